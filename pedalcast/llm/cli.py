"""CLI for the corpus operators. Run ``python -m pedalcast.llm --help`` to list the commands.

Each command reads the Parquet table ``source`` and writes to ``output``, which must not exist yet.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pedalcast.llm import quality, secret_scan
from pedalcast.llm.decontamination import drop_contaminated
from pedalcast.llm.fingerprints import extract_anchors
from pedalcast.llm.mixing import CorpusMix, MixConfig
from pedalcast.llm.near_duplicates import drop_near_duplicates
from pedalcast.llm.quotations import build_chats
from pedalcast.llm.repeated_passages import WINDOW_WORDS, remove_repeated_passages
from pedalcast.llm.resharding import ShardedCorpus
from pedalcast.llm.shingles import SimilarityConfig
from pedalcast.llm.token_counts import UnigramVocabulary, count_tokens
from pedalcast.runtime import build_session
from pedalcast.sources import files
from pedalcast.sources.tables import read_table

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and write the DataFrame it returns, if any, to ``output``."""
    parser = _parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if files.exists(spark, args.output):
        parser.exit(1, f"{parser.prog}: {args.output} exists already\n")
    try:
        result_df = args.run(spark, args)
    except FileNotFoundError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result_df is not None:
        result_df.write.parquet(args.output)


def _filter_quality(spark: SparkSession, given: Arguments) -> DataFrame:
    """Fit a ranking model to labels (doc_id, quality) and keep documents above its threshold."""
    documents_df = read_table(spark, given.source)
    labels_df = read_table(spark, given.labels)
    model = quality.fit_to_labels(
        quality.compute_text_statistics(documents_df), labels_df
    )
    return quality.drop_low_quality(documents_df, model)


def _deduplicate(spark: SparkSession, given: Arguments) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return drop_near_duplicates(
        read_table(spark, given.source), SimilarityConfig(percent=given.percent)
    )


def _remove_repeated_passages(spark: SparkSession, given: Arguments) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, given.source), given.window_words)


def _decontaminate(spark: SparkSession, given: Arguments) -> DataFrame:
    """Drop documents that contain a passage from a benchmark (item_id, text)."""
    return drop_contaminated(
        read_table(spark, given.source), read_table(spark, given.benchmark)
    )


def _scan_secrets(spark: SparkSession, given: Arguments) -> DataFrame:
    """List candidate credentials, scored by a forest classifier trained on labelled findings."""
    documents_df = read_table(spark, given.source)
    findings_df = read_table(spark, given.findings)
    scanner = secret_scan.train_scanner(
        findings_df, secret_scan.build_corpus_dictionary(documents_df)
    )
    return scanner.scan(documents_df, given.path_column)


def _fingerprint(spark: SparkSession, given: Arguments) -> DataFrame:
    """List the closed-syncmer anchors of every document, with their positions."""
    return extract_anchors(read_table(spark, given.source))


def _count_tokens(spark: SparkSession, given: Arguments) -> DataFrame:
    """Add n_tokens under the vocabulary of a local tokenizer.json or SentencePiece model."""
    vocabulary = UnigramVocabulary.from_file(given.vocabulary)
    return count_tokens(read_table(spark, given.source), vocabulary)


def _build_chats(spark: SparkSession, given: Arguments) -> DataFrame:
    """Build chats in reply order from messages (conv_id, turn, role, text), removing quoted text."""
    return build_chats(read_table(spark, given.source))


def _mix(spark: SparkSession, given: Arguments) -> DataFrame:
    """Resample the listed sources to their target weights and drop all other sources."""
    config = MixConfig(
        dict(given.weights), given.volume, given.max_epochs, seed=given.seed
    )
    return CorpusMix(read_table(spark, given.source), config).documents()


def _reshard(spark: SparkSession, given: Arguments) -> None:
    """Rebalance a table into equal shards. Files that lose no rows stay in the source."""
    files.require_exists(spark, given.source, "table")
    corpus = ShardedCorpus.adopt(spark, given.source, given.shards)
    corpus.reshard([1] * given.shards, given.output)


def _parse_source_weight(text: str) -> tuple[str, float]:
    name, weight = text.rsplit("=", 1)
    return name, float(weight)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pedalcast.llm")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *extra_inputs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in ("source", *extra_inputs, "output"):
            subparser.add_argument(path_arg)
        return subparser

    add_command("filter-quality", _filter_quality, "labels")
    dedup_parser = add_command("drop-copies", _deduplicate)
    dedup_parser.add_argument(
        "--percent", type=int, default=SimilarityConfig.percent, help="least similarity"
    )
    repeats_parser = add_command("cut-repeats", _remove_repeated_passages)
    repeats_parser.add_argument(
        "--window-words", type=int, default=WINDOW_WORDS, help="least passage"
    )
    add_command("decontaminate", _decontaminate, "benchmark")
    secrets_parser = add_command("scan-secrets", _scan_secrets, "findings")
    secrets_parser.add_argument(
        "--path-column", default="path", help="says where a document is from"
    )
    add_command("fingerprint", _fingerprint)
    add_command("count-tokens", _count_tokens, "vocabulary")
    add_command("build-chats", _build_chats)
    mix_parser = add_command("mix", _mix)
    mix_parser.add_argument(
        "weights", nargs="+", type=_parse_source_weight, metavar="source=weight"
    )
    mix_parser.add_argument(
        "--volume",
        type=float,
        default=MixConfig.volume,
        help="times the corpus's words",
    )
    mix_parser.add_argument(
        "--max-epochs", type=float, default=MixConfig.max_epochs, help="of any source"
    )
    mix_parser.add_argument(
        "--seed", type=int, default=MixConfig.seed, help="of draws and permutations"
    )
    reshard_parser = add_command("reshard", _reshard)
    reshard_parser.add_argument("shards", type=int, help="their number")
    return parser
