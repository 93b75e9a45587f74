"""Run a corpus query from the command line: ``python -m vialflow.llm --help``."""

from vialflow.cli import main
from vialflow.llm import queries

JOB_GROUPS = {
    "Filtering": [
        queries.document_languages,
        queries.document_grades,
        queries.url_verdicts,
        queries.benchmark_overlap,
    ],
    "Deduplication": [
        queries.deduplicated_lines,
        queries.near_duplicate_components,
        queries.repeated_passages,
    ],
    "Search": [queries.embedding_neighbours],
    "Tokens": [queries.packed_pieces, queries.stored_tokens],
}

if __name__ == "__main__":
    main(subjects=JOB_GROUPS)
