"""Read-only analyses of messages, valid trades and the rejection log."""
