"""Expected-result SQL (DuckDB dialect) stating what each job returns.

Each job with an exactly stated result has a ``sql/<job>.sql`` file beside the
plans. It is composed with the shared definitions -- the decoded topic, the
accepted messages, the archive seed and a few derived tables -- into one
statement over tables registered under their own names. The tests run these
statements on small tables and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Where the decoded payloads come from: the topic, unless a job's file starts
# with ``-- payloads: archive``.
PAYLOAD_SOURCES = {"topic": "topic_payloads", "archive": "archive_payloads"}

# Shared definitions, in dependency order.
SHARED = [
    "decoded_messages",
    "accepted_messages",
    "archive_seed",
    "current_totals_cte",
    "upserted_lookup_cte",
    "conformed_batches_cte",
    "running_order_cte",
]


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def expected_sql(job: str) -> str:
    """The complete statement for ``job``."""
    body = _read(job)
    source = "archive" if body.startswith("-- payloads: archive") else "topic"
    lines = [line for line in body.splitlines() if not line.startswith("--")]
    shared = [PAYLOAD_SOURCES[source], *SHARED]
    return "WITH " + ",\n".join(_read(name) for name in shared) + "\n" + "\n".join(lines)


def jobs_with_expected_sql() -> list[str]:
    """Names of the jobs that have an expected-result statement."""
    helpers = set(SHARED) | set(PAYLOAD_SOURCES.values())
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in helpers)
