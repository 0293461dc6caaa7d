"""Run one of the corpus jobs from the command line."""

from starloom.cli import main
from starloom.llm import jobs

COMMANDS = (
    jobs.archived_pages,
    jobs.training_shards,
    jobs.quality_scores,
    jobs.deduplicated_lines,
    jobs.toxicity_scores,
    jobs.benchmark_leaks,
    jobs.packed_pieces,
    jobs.document_fingerprints,
    jobs.near_duplicate_classes,
    jobs.leaked_secrets,
)

if __name__ == "__main__":
    main({job.__name__: job for job in COMMANDS})
