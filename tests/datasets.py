"""Small generated test datasets. All names, text and data corruption are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeloom.plans.dataset import SCHEMAS

ALL_SCHEMAS = SCHEMAS | {
    "supplier": "s_suppkey bigint, s_name string",
    "part": "p_partkey bigint, p_name string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_quantity double",
}

HOT_KEY = 77
TEXTS = [
    None,
    "",
    " ",
    "Oak",
    "oak",
    "Oak ",
    'a, "b"',
    "a\nb",
    "a\r\nb",
    "a\r",
    "back\\",
    "é",
    "￮",
    "\U0001d11e",
]
WEIGHTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -1.0,
    1e39,
    0.1,
    0.5,
    1.0,
    2.5,
    3.0,
    7.25,
]
AGES = [None, -1, 0, 30, 150, 2**31]
ID_TEXTS = ["1", "2", "3", "4", "-5", "007", "-0", "9223372036854775807"]
BAD_ID_TEXTS = [
    "9223372036854775808",
    "+1",
    "1.0",
    "x",
    "٣",
    "",
    "-",
    "1e3",
    "#",
    "1 ",
    "1\x0b",
]


def write_dataset(folder: Path, tables: dict[str, list[tuple]], parts: int = 3) -> str:
    """Write each table as ``parts`` Parquet files. Tables missing from ``tables`` are written empty."""
    for name, ddl in ALL_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(parts):
            records = [
                dict(zip(schema.names, row))
                for row in tables.get(name, [])[part::parts]
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(folder)


def _generate_social_graph(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    ids = [*range(0, 150, 5), HOT_KEY, -3, 2**32 - 1, 2**32, 2**63 - 1, -(2**63)]
    endpoints = [*ids, None, 999]
    slugs = [*TEXTS, "5", "77"]

    def generate_timestamp() -> datetime | None:
        return choice(
            [
                None,
                *[datetime(2025, 1, 1) + timedelta(days=rng.randrange(400), hours=23)]
                * 8,
            ]
        )

    def generate_properties() -> list | None:
        entries = [
            {
                "name": choice([None, "", "a.b", "Lang", "lang", "id", "`"]),
                "value": choice(TEXTS),
            }
            for _ in range(4)
        ]
        return choice([None, [], entries, entries])

    def generate_follow(source, target) -> tuple:
        return (
            source,
            target,
            choice([None, 1999, 2020, -1]),
            choice(WEIGHTS),
            generate_timestamp(),
        )

    def generate_like() -> tuple:
        liked_on = choice(
            [None, date(2025, 3, 1), date(2025, 10, 31), date(2025, 11, 1)]
        )
        return (
            liked_on,
            choice([*slugs, "unknown"]),
            choice([None, 0, 1, 3, 5, 99]),
            choice(endpoints + [HOT_KEY] * 20),
            choice(TEXTS),
        )

    def generate_change(change_id: int) -> tuple:
        op = choice(
            [
                None,
                "PUT_EDGE",
                "noop",
                *["put_edge", "drop_edge", "put_node", "drop_node"] * 3,
            ]
        )
        key = choice(
            [
                (5, HOT_KEY),
                (choice(endpoints[::3] + [998, 999]), choice([HOT_KEY, 0, 999, None])),
            ]
        )
        changed_at = choice([None, *[datetime(2026, 1, day) for day in range(1, 5)]])
        return (
            change_id,
            op,
            *key,
            2026,
            choice(WEIGHTS),
            choice(TEXTS),
            30,
            choice(TEXTS),
            changed_at,
            datetime(2026, 2, 1),
        )

    chain = list(range(1000, 1006))
    user_ids = [*ids, *chain, 2000, 2001, 2002, None, None, 10, 10, 15, *[3000] * 25]
    pairs = [(choice(endpoints), choice(endpoints)) for _ in range(130)] + [
        (choice(endpoints), HOT_KEY) for _ in range(70)
    ]
    pairs += [(HOT_KEY, choice(endpoints)) for _ in range(25)] + [
        *zip([HOT_KEY, *chain], chain),
        (2000, 2001),
        (2001, 2000),
    ]
    pairs += [(source, target) for source in (1004, 1005) for target in range(0, 30, 5)]
    changes = [generate_change(3 * i) for i in range(120)]
    topic_attributes = (
        "title",
        1,
        0.5,
        True,
        date(2025, 1, 1),
        Decimal("1.25"),
        b"\0\xff",
        ["a", None],
        {"lat": 1.0, "lon": None},
    )
    return {
        "nodes_user": [
            (node, choice(TEXTS), choice(AGES), choice(TEXTS), generate_properties())
            for node in user_ids
        ],
        "nodes_city": [
            (city, choice(TEXTS), None) for city in (5, 500, 600, 600, 700, None)
        ],
        "nodes_topic": [
            (slug, *choice([topic_attributes, ()])) for slug in [*slugs, "oak"]
        ],
        "edges_follows": [generate_follow(*pair) for pair in pairs]
        + [generate_follow(5, HOT_KEY)] * 60,
        "edges_livesin": [
            (choice(endpoints), choice([5, 500, 500, 500, 600, 800, None]))
            for _ in range(80)
        ]
        + [(5, 5)],
        "edges_likes": [generate_like() for _ in range(120)]
        + [(None, "5", 1, 5, None)] * 2,
        "graph_changes": changes + changes[::7],
    }


def _generate_dump_lines(rng: random.Random) -> list[tuple]:
    def generate_id_field() -> str:
        return rng.choice(ID_TEXTS * 4 + BAD_ID_TEXTS)

    def generate_snap_line() -> str:
        templates = ["{} {}"] * 6 + [
            "\t{}\t {} rest\r",
            "{}",
            "{},{}",
            "",
            " \r",
            " # {} {}",
            "# Nodes: 3 Edges: 2\r",
        ]
        return rng.choice(templates).format(generate_id_field(), generate_id_field())

    def generate_csv_line() -> str:
        templates = ["{},{}", "{}"] * 5 + [
            '"{}","{}"',
            '{},"a,""b"""',
            '{},a"b',
            '{},"a"b',
            "{},",
            '{},""',
            "{},{},",
            "",
        ]
        return rng.choice(templates).format(
            generate_id_field(), generate_id_field()
        ) + rng.choice(["", "\r", "\r", "\r", "\r\r"])

    dumps = {
        (1, "snap"): ["# big graph", *[generate_snap_line() for _ in range(150)]],
        (2, "snap"): ["# Nodes: 3 Edges: 2", "1 2", "2 2"],
        (3, "snap"): ["# Nodes: 1 Edges: 1", "1 2"],
        (4, "snap"): ["#  Nodes: 1 Edges: 0"],
        (5, "nodes_csv"): [
            "id,club\r",
            *[generate_csv_line() for _ in range(25)],
            "1," + '"' + 'x""' * 20_000 + '"',
        ],
        (5, "edges_csv"): [
            "source,target\r",
            *[generate_csv_line() for _ in range(150)],
        ],
        (6, "nodes_csv"): ["1", *[generate_csv_line() for _ in range(20)]],
        (6, "edges_csv"): ["1,2", *[generate_csv_line() for _ in range(30)]],
        (7, "edges_csv"): ["id,club", "1,2"],
    }
    return [
        (*file_key, line_no, line)
        for file_key, lines in dumps.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_archive_tables(rng: random.Random) -> dict[str, list[tuple]]:
    manifest_ddl = "CREATE REL TABLE edges(FROM nodes TO nodes);"
    corruptions = [
        {},
        {},
        {"ptr": lambda ptr: [0] * len(ptr), "targets": lambda targets: []},
        {"ptr": lambda ptr: [ptr[0], ptr[-1], *ptr[2:]]},
        {"ptr": lambda ptr: [-4, *ptr[1:-1], ptr[-1] + 500]},
        {"ptr": lambda ptr: ptr[1:]},
        {"ptr": lambda ptr: ptr[:1]},
        {"ptr": lambda ptr: []},
        {"targets": lambda targets: targets[:-2]},
        {"targets": lambda targets: [-1, 10**12, *targets[:1:-1]]},
        {"nodes": lambda keys: keys[::-1]},
        {"nodes": lambda keys: [keys[1], keys[0], *keys[2:]]},
        {"nodes": lambda keys: []},
        {"mapping": lambda keys: keys[:-2]},
        {"mapping": lambda keys: []},
        {"claims": lambda metadata: (None, None, None)},
        {"claims": lambda metadata: None},
        {"manifest": lambda text: None},
        {
            "manifest": lambda text: text
            + "\ncreate\trel TABLE `EDGES` (\r\nFROM `Nodes` TO Other, FROM a TO b);"
        },
    ]
    tables = {
        "stored_bundles": [],
        "stored_keys": [],
        "stored_indptr": [],
        "stored_indices": [],
    }
    for bundle_id, corruption in enumerate(corruptions):
        keys = [*range(10, 10 + (60 if bundle_id == 1 else 7)), None]
        degrees = [
            2,
            150 if bundle_id == 1 else 0,
            *[rng.randrange(4) for _ in keys[2:]],
        ]
        targets = [
            target
            for degree in degrees
            for target in sorted(rng.choices(range(len(keys)), k=degree))
        ]
        valid_bundle = {
            "nodes": keys,
            "mapping": keys,
            "ptr": list(accumulate(degrees, initial=0)),
            "targets": targets,
            "claims": (len(keys), len(targets), bundle_id % 4 == 0),
            "manifest": manifest_ddl,
        }
        bundle = {
            name: corruption[name](value) if name in corruption else value
            for name, value in valid_bundle.items()
        }
        if bundle["claims"]:
            tables["stored_bundles"].append(
                (bundle_id, "g", *bundle["claims"], bundle["manifest"])
            )
        for kind in ("nodes", "mapping"):
            tables["stored_keys"] += [
                (bundle_id, "nodes", kind, *row) for row in enumerate(bundle[kind])
            ]
        tables["stored_indptr"] += [
            (bundle_id, "edges", *row) for row in enumerate(bundle["ptr"])
        ]
        for row in enumerate(bundle["targets"]):
            tables["stored_indices"].append(
                (bundle_id, "edges", *row, rng.choice(WEIGHTS))
            )
    return tables


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, extreme values, unusual text, corrupt arrays and hot-key skew."""
    rng = random.Random(seed)
    order_keys = [1] * 15 + list(range(30))
    part_keys = [*range(22), None]
    supplier_keys = [0, 1, 2, 9, None]
    return {
        **_generate_social_graph(rng),
        **_generate_archive_tables(rng),
        "dump_lines": _generate_dump_lines(rng),
        "supplier": [(key, "supplier") for key in (2, 0, 1)],
        "part": [(key, "part") for key in range(20, 0, -1)],
        "lineitem": [
            tuple(map(rng.choice, (order_keys, part_keys, supplier_keys, WEIGHTS)))
            for _ in range(150)
        ],
    }
