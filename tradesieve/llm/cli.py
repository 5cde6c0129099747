"""Apply one corpus operator to a Parquet table, and write its whole result to a new folder.

python -m tradesieve.llm near-dedup /data/documents /data/families --threshold-percent 80
"""

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesieve.llm import (
    bpe,
    chat,
    decontamination,
    jaccard_join,
    lm_scoring,
    suffix_dedup,
)
from tradesieve.llm.corpus import binary_labels
from tradesieve.llm.decontamination import PositionalIndex
from tradesieve.llm.exact_dedup import exact_duplicates
from tradesieve.llm.line_dedup import remove_repeated_lines
from tradesieve.llm.quality import score_quality
from tradesieve.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tradesieve.session import build_session


def _read_labels(docs: DataFrame, path: str, label_column: str) -> DataFrame:
    return binary_labels(docs.sparkSession.read.parquet(path), label_column)


def _run_toxicity(docs: DataFrame, labels: str, max_examples: int) -> DataFrame:
    return score_toxicity(
        docs,
        fit_toxicity(
            docs, _read_labels(docs, labels, "toxic"), TrainingConfig(max_examples)
        ),
    )


def _run_quality(docs: DataFrame, labels: str) -> DataFrame:
    return score_quality(docs, _read_labels(docs, labels, "quality"))


def _run_lm_scoring(docs: DataFrame, training: str, context_bytes: int) -> DataFrame:
    return lm_scoring.score_documents(docs, F.expr(training), context_bytes)


def _run_contamination(
    docs: DataFrame, benchmark: str, index: str | None, **options: int
) -> DataFrame:
    positional_index = (
        PositionalIndex.open(docs, index) if index else PositionalIndex.build(docs)
    )
    return decontamination.detect_contamination(
        positional_index, docs.sparkSession.read.parquet(benchmark), **options
    )


def _encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    return bpe.encode_documents(docs, bpe.BytePairCodec(tokenizer))


def _decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    return bpe.decode_documents(encoded, bpe.BytePairCodec(tokenizer))


def _with_parquet_output(operator: Callable[..., DataFrame]) -> Callable[..., None]:
    return lambda df, path, **options: operator(df, **options).write.parquet(path)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets a callable ``job(input_df, output_path, **options)``."""
    parser = ArgumentParser(
        prog="python -m tradesieve.llm", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Callable, description: str) -> Callable:
        subparser = subparsers.add_parser(
            name,
            help=description,
            description=description,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_command(
        "exact-dedup",
        _with_parquet_output(exact_duplicates),
        "each document's group of identical texts",
    )
    add_command(
        "line-dedup",
        _with_parquet_output(remove_repeated_lines),
        "the documents without repeated groups of lines",
    )

    add_argument = add_command(
        "near-dedup",
        _with_parquet_output(jaccard_join.jaccard_components),
        "each document's family of near copies",
    )
    add_argument(
        "--shingle-words",
        type=int,
        default=jaccard_join.SHINGLE_WORDS,
        help="words in a shingle",
    )
    add_argument(
        "--threshold-percent",
        type=int,
        default=jaccard_join.THRESHOLD_PERCENT,
        help="similarity that links",
    )

    substring_dedup_job = _with_parquet_output(suffix_dedup.remove_repeated_substrings)
    add_argument = add_command(
        "substring-dedup",
        substring_dedup_job,
        "each document's repeated spans, and the bytes that remain",
    )
    add_argument(
        "--window-bytes",
        type=int,
        default=suffix_dedup.WINDOW_BYTES,
        help="the shortest repeat that is removed",
    )

    add_command(
        "index",
        PositionalIndex.build,
        "where every word stands, for any number of contamination runs",
    )
    add_argument = add_command(
        "contamination",
        _with_parquet_output(_run_contamination),
        "the benchmark text in each document",
    )
    add_argument("benchmark", help="a Parquet table of item_id and text")
    add_argument("--index", help="the output of the index command for the same input")
    add_argument(
        "--window-words",
        type=int,
        default=decontamination.WINDOW_WORDS,
        help="words that must match in a row",
    )
    add_argument(
        "--slop", type=int, default=0, help="how far a word may stand from its place"
    )

    add_argument = add_command(
        "toxicity",
        _with_parquet_output(_run_toxicity),
        "each document's chance of being toxic",
    )
    add_argument("labels", help="a Parquet table of doc_id and toxic, 0 or 1")
    add_argument(
        "--max-examples",
        type=int,
        default=TrainingConfig.max_examples,
        help="labelled documents to learn from",
    )
    add_argument = add_command(
        "quality",
        _with_parquet_output(_run_quality),
        "each document's chance of being good text",
    )
    add_argument("labels", help="a Parquet table of doc_id and quality, 0 or 1")

    add_argument = add_command(
        "language-model",
        _with_parquet_output(_run_lm_scoring),
        "each document's log probability and bits per byte",
    )
    add_argument(
        "--training",
        default="true",
        help="a SQL condition for the documents to learn from",
    )
    add_argument(
        "--context-bytes",
        type=int,
        default=lm_scoring.CONTEXT_BYTES,
        help="the depth of the context tree",
    )

    add_argument = add_command(
        "encode", _with_parquet_output(_encode), "each document's token ids"
    )
    add_argument("tokenizer", help="a tokenizer.json file on this machine")
    add_argument = add_command(
        "decode", _with_parquet_output(_decode), "the text of each list of token ids"
    )
    add_argument("tokenizer", help="the file that they were encoded with")

    add_argument = add_command(
        "chat",
        _with_parquet_output(chat.format_conversations),
        "each conversation as text with a loss mask",
    )
    add_argument(
        "--turns-per-row",
        type=int,
        help="cut conversations into parts of this many turn numbers",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, input_path, output_path = (
        options.pop(name) for name in ("job", "input", "output")
    )
    job((spark or build_session()).read.parquet(input_path), output_path, **options)
