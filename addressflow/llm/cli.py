"""Run corpus jobs. Each job reads a Parquet table and writes a new one, so jobs can be chained."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from addressflow.llm.bpe import BpeCodec
from addressflow.llm.collocations import PhraseCounts, score_phrases
from addressflow.llm.decontamination import MatchConfig, drop_contaminated
from addressflow.llm.exact_dedup import drop_exact_duplicates
from addressflow.llm.language import LanguageIdentifier
from addressflow.llm.main_text import fit_page_model, main_text
from addressflow.llm.near_dedup import drop_near_duplicates
from addressflow.llm.page_layouts import training_pages
from addressflow.llm.quality import fit_quality_model, quality_score
from addressflow.llm.ranked_search import index_rows, search
from addressflow.llm.secret_scan import SecretScanner
from addressflow.llm.substring_dedup import longest_repeats, remove_duplicate_substrings
from addressflow.llm.token_counts import length_histogram, length_profile
from addressflow.llm.token_store import write_token_store
from addressflow.llm.tokenizer import TokenizerFile
from addressflow.session import build_session, releasing_stages


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If the output already exists, fail without overwriting it."""
    args = _parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("addressflow-corpus")
    with releasing_stages(spark):
        if (result := args.job(spark.read.parquet(args.input), args)) is not None:
            result.write.parquet(args.output)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m addressflow.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(name: str, job: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--input", required=True, help="Parquet table to read")
        subparser.add_argument("--output", required=True, help="new folder to write")
        return subparser.add_argument

    tokenizer_kwargs = {
        "type": _tokenizer,
        "required": True,
        "help": "JSON file of a tokenizer",
    }
    add_job("extract", _extract)(
        "--labelled", help="table of html and its main text to learn from"
    )
    add_job("language", _language)(
        "--labelled", help="table of text and lang to learn from"
    )
    add_job("dedup", _dedup)
    add_arg = add_job("near-dedup", _near_dedup)
    add_arg(
        "--threshold",
        type=float,
        default=0.8,
        help="least similarity of five-word shingles",
    )
    add_arg = add_job("decontaminate", _decontaminate)
    add_arg("--benchmark", required=True, help="table of item_id and text")
    add_arg(
        "--threshold",
        type=float,
        default=MatchConfig().threshold,
        help="least similarity",
    )
    add_arg("--width", type=int, default=MatchConfig().width, help="words in a shingle")
    add_arg(
        "--radius",
        type=int,
        default=MatchConfig().radius,
        help="most differing bits of 128",
    )
    add_arg = add_job("quality", _quality)
    add_arg("--labels", required=True, help="table of doc_id and quality, 0 or 1")
    add_arg("--min-score", type=float, default=0.5, help="least share of good text")
    add_job("secrets", _secrets)(
        "--credentials", help="table of known ones, as a column secret"
    )
    add_job("encode", _encode)("--tokenizer", **tokenizer_kwargs)
    add_job("count-tokens", _count_tokens)("--tokenizer", **tokenizer_kwargs)
    add_arg = add_job("store-tokens", _store_tokens)
    add_arg("--tokenizer", **tokenizer_kwargs)
    add_arg("--end-id", type=int, required=True, help="id to append to each document")
    add_job("index", _index)
    add_arg = add_job("search", _search)
    add_arg("--queries", required=True, help="table of item_id and text")
    add_arg("--top", type=int, default=10, help="documents to return for each query")
    add_arg = add_job("cut-repeats", _cut_repeats)
    add_arg(
        "--min-words",
        type=int,
        default=13,
        help="length of the shortest passage to cut",
    )
    add_job("measure-repeats", _measure_repeats)
    add_arg = add_job("collocations", _collocations)
    add_arg("--max-words", type=int, default=4, help="length of the longest phrase")
    add_arg("--min-count", type=int, default=30, help="least number of occurrences")
    return parser


def _extract(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Extract each page's main text, training by default on common layouts and their markup."""
    labelled = _read(pages, args.labelled) if args.labelled else training_pages(pages)
    text = main_text(fit_page_model(labelled))
    return pages.select(col("page_id").alias("doc_id"), "url", text.alias("text"))


def _language(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep documents in a known language, training by default on the input's lang column."""
    labelled = _read(docs, args.labelled) if args.labelled else docs
    return LanguageIdentifier.fit(labelled).drop_rejected(docs)


def _dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop exact duplicates, keeping one document per distinct text."""
    return drop_exact_duplicates(docs)


def _near_dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop near duplicates, keeping one document per cluster."""
    return drop_near_duplicates(docs, args.threshold)


def _decontaminate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    config = MatchConfig(args.threshold, args.width, args.radius)
    return drop_contaminated(docs, _read(docs, args.benchmark), config)


def _quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Filter documents by quality score, using a model trained on the labelled ones."""
    model = fit_quality_model(docs, _read(docs, args.labels))
    return docs.filter(quality_score(model) >= args.min_score)


def _secrets(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Report the kind and position of each detected secret, without its value."""
    credentials = _read(docs, args.credentials) if args.credentials else None
    return docs.select("doc_id", inline(SecretScanner.fit(docs, credentials).spans()))


def _encode(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Encode each document as token IDs."""
    return BpeCodec.fit(docs, args.tokenizer).encode(docs)


def _count_tokens(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Count documents and tokens by sequence length."""
    return length_profile(length_histogram(docs, args.tokenizer))


def _store_tokens(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write the token IDs of all documents to a compressed token store."""
    write_token_store(docs, args.tokenizer, args.output, args.end_id)


def _index(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Build an inverted index of the documents as input for the search job."""
    return index_rows(docs)


def _search(index: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Rank the indexed documents for every query."""
    return search(index, _read(index, args.queries), args.top)


def _cut_repeats(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return remove_duplicate_substrings(docs, args.min_words)


def _measure_repeats(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List documents with duplicate passages and the approximate length of the longest one."""
    return longest_repeats(docs)


def _collocations(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Score each language's frequent phrases by association strength."""
    return score_phrases(PhraseCounts.of(docs, args.max_words, args.min_count))


def _read(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(path)


def _tokenizer(path: str) -> TokenizerFile:
    return TokenizerFile.read(path, ".")
