"""Run a ready-made corpus job and store its result."""

import argparse

from panelrank.llm import queries
from panelrank.session import build_session
from panelrank.storage import write_table

JOBS = (
    queries.language_model_scores,
    queries.embedding_neighbours,
    queries.chat_examples,
    queries.quality_scores,
    queries.deduplicated_lines,
    queries.benchmark_overlap,
    queries.near_duplicates,
    queries.token_round_trip,
    queries.toxicity_scores,
    queries.deduplicated_passages,
    queries.benchmark_search,
    queries.embedding_codes,
    queries.source_mix,
)


def main(argv: list[str] | None = None) -> None:
    """Run the selected job and write its result to a Parquet table named after the job."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser("panelrank.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="folder for the result")
    arguments = parser.parse_args(argv)
    result = jobs[arguments.job](build_session(), arguments.data)
    write_table(result, arguments.output, arguments.job).show()


if __name__ == "__main__":
    main()
