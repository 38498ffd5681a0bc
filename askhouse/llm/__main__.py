"""Run a corpus operator on a folder of tables, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from askhouse.llm import queries
from askhouse.session import build_session

_JOBS = {
    "lines": queries.boilerplate_free_documents,
    "near-duplicates": queries.near_duplicate_components,
    "toxicity": queries.toxicity_scores,
    "html": queries.page_texts,
    "search": queries.nearest_embeddings,
    "contamination": queries.benchmark_contamination,
    "repeats": queries.repeated_string_removals,
    "shards": queries.shard_manifest,
    "languages": queries.document_languages,
    "packing": queries.packing_manifest,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="askhouse.llm", description=__doc__)
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    _JOBS[args.job](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
