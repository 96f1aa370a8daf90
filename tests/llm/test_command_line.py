"""Tests for the corpus job CLI."""

from certloom.cli import build_parser
from certloom.llm.__main__ import JOBS


def test_corpus_job_parameters_are_exposed_as_cli_options():
    args = build_parser(JOBS).parse_args(
        "near_duplicate_groups in --percent 90".split()
    )
    assert (args.job.__name__, args.shingle_words, args.percent) == (
        "near_duplicate_groups",
        3,
        90,
    )
