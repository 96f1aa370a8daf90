"""CLI entry point for the corpus jobs: `python -m certloom.llm <job> <data_dir> [options]`."""

from certloom.cli import main
from certloom.llm import queries

JOBS = (
    queries.license_report,
    queries.quality_scores,
    queries.language_model_scores,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.embedding_neighbours,
    queries.bpe_round_trip,
    queries.token_file_export,
    queries.sequence_packing,
    queries.warc_export,
)

if __name__ == "__main__":
    main(jobs=JOBS)
