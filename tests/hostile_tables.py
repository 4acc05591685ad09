"""Generate a copy of the sample tables with deliberately corrupted values for edge-case tests.

Key uniqueness and duplicate rows are preserved. Any other value may be null, extreme, out of range or low-cardinality.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from aquifold.columns import MEASURES
from aquifold.queries.networks import NODES
from aquifold.sources.tables import SCHEMAS

NAMES = [None, "", " ", "Hot", "Hot", "Hot", "hot", "%s {0} \\", "é", "é", "a''b'''"]
AMOUNTS = [None, 0, -1, 1, 10**8, 10**15, -(10**15)]
TEXTS = [
    None,
    "",
    ".000",
    "0",
    "-1",
    "+2.000",
    " 7 ",
    "1..2",
    "5.000.000",
    "999.999.999.999.999",
    "1" * 19,
]
TIMESTAMPS = [
    datetime(2025, 1, 31, 23, 59, 59, 999_999, UTC),
    datetime(2025, 2, 1, tzinfo=UTC),
]
LABELS = [None, -1, 0, 1, 2]
UNITS = [None, -4, 0, 1, 50_000]
DOMAINS = [None, [], [None], [3, 3, None], [-2, 0], [50_000, 1]]
LINES = [
    "",
    ";;;",
    ";1;2;3",
    '"";"1";" 2.000 ";"3"',
    '"a;b";1;2',
    "x;-1;+0;1;;",
    "x,1,2,3",
    "\t",
    "\\;1;1;1",
]

REPLACEMENTS = {
    "water_lines": {"line_text": LINES},
    "water_reports": {
        "entity": NAMES,
        **dict.fromkeys(MEASURES, TEXTS),
        "reported_at": [None, *TIMESTAMPS],
    },
    "water_use": {
        "entity": NAMES,
        **dict.fromkeys([*MEASURES, "capacity"], AMOUNTS),
        "basin_id": [None, -(2**63), 0],
        "peer_group": [None, -5, 2**31 - 1],
        "shortage": LABELS,
    },
    "water_facts": {
        "entity": NAMES,
        "fact_name": [None, "annual "],
        "amount": AMOUNTS,
        "asserted_at": TIMESTAMPS,
    },
    "shortage_forecasts": {
        "model_name": ["", "007", "a/b=c"],
        "row_id": [None, 1],
        **dict.fromkeys(["actual", "predicted"], LABELS),
    },
    "allocation_requests": {
        "entity": NAMES,
        **dict.fromkeys(["use_domain", "supply_domain"], DOMAINS),
        **dict.fromkeys(["min_use", "overuse_weight", "underuse_weight"], UNITS),
    },
    "allocation_proposals": {
        "request_id": [None, 1],
        "use_units": UNITS,
        "supply_units": UNITS,
    },
    "band_surveys": dict.fromkeys(NODES, [None, -1, 0, 0, 1]),
    "evidence_cases": dict.fromkeys(NODES, [None, None, -1, 0, 99]),
}


def write_edge_case_tables(
    source_dir: str, target_dir: Path, fraction: float = 0.15
) -> None:
    """Copy the tables, replacing about `fraction` of the values in the columns listed in `REPLACEMENTS`."""
    for table_name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            rng = random.Random(row[table.column_names[0]])
            for column, choices in REPLACEMENTS.get(table_name, {}).items():
                if rng.random() < fraction:
                    row[column] = rng.choice(choices)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )
