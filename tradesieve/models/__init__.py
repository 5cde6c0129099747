"""Statistical models that detect issues the fixed business rules miss."""
