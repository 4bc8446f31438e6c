"""Small input tables covering edge cases. All customers, titles and texts are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from segmentry.schema import FEATURES, GENRES, HABITS, PROFILE_FIELDS, SHARES, TABLES

MARCH = date(2024, 3, 31)
FEBRUARY = date(2024, 2, 29)
DECEMBER = date(2023, 12, 31)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "🙂",
    "ab ab",
    "Ab ab",
    "up down",
    "é 日本",
    "ab" * 300,
]


def table(name: str, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow input table from dicts keyed by column name or tuples in column order."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write(folder: Path, tables: dict[str, list]) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_profile(
    customer: int, market: str = "XA", end: date = MARCH, **overrides
) -> dict:
    """Build a complete viewer profile deterministically from the arguments."""
    rng = random.Random(f"{customer}{market}{end}")
    minutes = rng.uniform(200, 9000)
    return {
        "customer_id": customer,
        "encrypted_customer_id": f"c{customer}",
        "minutes_viewed": minutes,
        "titles_viewed": int(minutes / 50) + rng.randrange(20),
        **{name: minutes * rng.random() ** 3 for name in SHARES},
        "avg_awards": rng.uniform(0, 9),
        "avg_ratings": rng.uniform(4, 9),
        "freq_ratings": rng.uniform(10, 9000),
        "days_since_first_stream": rng.uniform(300, 1000),
        "distinct_streaming_days": rng.randrange(5, 300),
        "minutes_per_day": rng.uniform(20, 400),
        "country_code": market,
        "profile_end": end,
        **overrides,
    }


def make_centroid(
    kind: str, cluster_id: int, market: str, line_no: int, seed: int | None
) -> dict:
    """Build a centroid with coordinates determined by ``seed``, or all zeros if it is None."""
    rng = random.Random(seed)
    features = {
        name: 0.0 if seed is None else rng.uniform(10, 45) for name in FEATURES[kind]
    }
    return {
        "cluster_id": cluster_id,
        "country_code": market,
        "line_no": line_no,
        **features,
    }


def _make_profiles() -> list[dict]:
    unloads = {
        ("XA", MARCH): 60,
        ("XA", DECEMBER): 30,
        ("XB", FEBRUARY): 24,
        ("XC", MARCH): 12,
    }
    unloads |= {("XE", MARCH): 7, ("XF", MARCH): 1}
    rows = [
        make_profile(customer, *unload)
        for unload, n in unloads.items()
        for customer in range(n)
    ]
    high_activity = {"minutes_viewed": 8500.0, "titles_viewed": 400}
    overrides = [
        {"customer_id": None},
        {"customer_id": 3},
        {"encrypted_customer_id": None},
        {"minutes_per_day": 600.0},
        {"minutes_per_day": 599.9, "titles_viewed": 999},
        {"titles_viewed": 1000},
        {"titles_viewed": None},
        {"titles_viewed": 0},
        {"distinct_streaming_days": None},
        {"distinct_streaming_days": 0},
        {"minutes_viewed": None, "titles_viewed": 900},
        {**high_activity, "avg_ratings": None},
        {**high_activity, "drama": None},
        {**high_activity, **dict.fromkeys(GENRES, 0.0)},
        dict.fromkeys(GENRES, 0.0),
    ]
    metrics = (
        "minutes_viewed minutes_per_day avg_ratings avg_awards freq_ratings".split()
    )
    metrics += [
        "days_since_first_stream",
        "comedy",
        "minutes_web",
        "minutes_tamil_audio",
    ]
    overrides += [
        {name: value} for name in metrics for value in (None, nan, inf, -inf, 0.0, -5.0)
    ]
    rows += [make_profile(100 + i) | override for i, override in enumerate(overrides)]
    rows += [
        make_profile(1, "XG", customer_id=None),
        make_profile(1, "XH", minutes_viewed=None),
    ]
    return rows + rows[:4] + [rows[5]] * 40


def _labels(rng: random.Random) -> list[tuple]:
    end_dates = [
        date(2022, 12, 31),
        date(2023, 3, 31),
        date(2023, 9, 30),
        DECEMBER,
        MARCH,
    ]
    snapshots = [(1, "XA", end) for end in end_dates] + [
        (3, "XC", DECEMBER),
        (3, "XC", MARCH),
    ]
    snapshots += [(2, "XB", end) for end in (date(2024, 1, 31), FEBRUARY, MARCH)]
    rows = []
    for snapshot in snapshots:
        for customer in [*rng.sample(range(40), 28), *[3] * 6]:
            segments = rng.choice([11, 12, 12, 13, 99]), rng.choice([51, 52])
            quartiles = rng.choice([None, 1, 2, 3, 4]), rng.choice([None, 1, 4])
            rows.append((*snapshot, customer, *segments, rng.randrange(2), *quartiles))
    return (
        rows
        + rows[:5]
        + [rows[110]] * 150
        + [(1, "XA", end_dates[0], 7, 77, 78, 0, None, None)]
    )


def _make_viewing_rows(rng: random.Random) -> list[tuple]:
    unloads = [
        ("XA", MARCH),
        ("XA", DECEMBER),
        ("XB", FEBRUARY),
        ("XB", date(2024, 1, 31)),
    ]
    unloads += [("XC", MARCH), ("XA", date(2023, 6, 30)), ("XZ", MARCH)]
    title_names = [
        None,
        "",
        ' A, "B" \\',
        "two\nlines",
        "cr\rhere",
        "Ｚ",
        "😀",
        "plain",
        "plain",
    ]
    rows = []
    for _ in range(900):
        title_idx = rng.randrange(8)
        title_ids = rng.choice([None, f"t{title_idx}"]), rng.choice(
            [None, *[f"g{title_idx}"] * 9]
        )
        seconds = rng.choice(
            [None, nan, inf, -30.0, 0.0, *[float(rng.randrange(9000))] * 9]
        )
        customer_and_type = rng.choice([None, *range(45)]), rng.choice(
            ["TV", "TV", "Movie", None]
        )
        rows.append(
            (
                *customer_and_type,
                *title_ids,
                rng.choice(title_names),
                seconds,
                *rng.choice(unloads),
            )
        )
    for title_idx in range(240):
        seconds = float(60 * rng.randrange(50))
        rows.append(
            (
                3,
                "TV",
                f"t{title_idx % 90}",
                f"g{title_idx}",
                "Hit",
                seconds,
                "XA",
                MARCH,
            )
        )
    reconciled_row = (
        50,
        "TV",
        "t1",
        "g1",
        "plain",
        round(make_profile(50)["minutes_viewed"] * 60) + 60.0,
    )
    return rows + [rows[-1]] * 300 + [(*reconciled_row, "XA", MARCH)]


def make_profile_line(customer: int, **overrides) -> str:
    """Build a viewer profile as a tab-separated line of a delivery file."""
    row = make_profile(customer, **overrides)
    return "\t".join(
        "" if row[name] is None else str(row[name]) for name in PROFILE_FIELDS
    )


def _make_unload_lines() -> list[tuple]:
    raw_ids = [
        "",
        "-7",
        "007",
        "+7",
        " 7",
        "7.0",
        "٧",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ]
    raw_numbers = [
        "",
        "NaN",
        "nan",
        "Infinity",
        "1e999",
        "1.25E2",
        "1.",
        ".5",
        "1d",
        "0x10",
        "-0",
    ]
    profiles = [make_profile_line(1, customer_id=text) for text in raw_ids]
    profiles += [make_profile_line(2, minutes_viewed=text) for text in raw_numbers]
    profiles += [
        make_profile_line(3, titles_viewed=text) for text in (2**31 - 1, 2**31, "1.0")
    ]
    profiles += [
        "",
        " ",
        "\t",
        "4",
        "4\tx\t9",
        make_profile_line(5) + "\textra",
        profiles[1],
    ]
    profiles += [
        "\t".join(PROFILE_FIELDS),
        make_profile_line(6, customer_id="", drama="x"),
    ]
    titles = [f"{text}\tTV\tt1\tg1\tName\t60" for text in raw_ids]
    titles += [f'1\t\t\tg2\t"A, b" É \t{text}' for text in raw_numbers]
    titles += [
        "",
        "2",
        "2\tTV",
        "\t\t\t\t\t",
        "2\tTV\tt\tg\tn\t5\tx\ty",
        "2\tTV\tt\tg\tn\t5\r",
    ]
    habit_header = ["Extra", *reversed(HABITS[1:]), "CLUSTER_ID", HABITS[-1]]
    files = {
        "profiles_mkt1_XA_20240630/a.tsv": profiles,
        "profiles_mkt01_xa_20240630/b.tsv": profiles[:3],
        "profiles_mkt2_XB_20240229/a.tsv": profiles[:3],
        "profiles_mkt2_XB_20230229/a.tsv": profiles[:3],
        "profiles_mkt2_XB_20240229/deeper/a.tsv": profiles[:3],
        "titles_mkt1_XA_20240630/a_b.tsv": titles,
        "titles_mkt2_Xb_20231231/a.tsv": titles[:3],
        f"titles_mkt{10**18}_XA_20240630/a.tsv": titles[:3],
        "tmp_titles/a.tsv": titles[:3],
        "no_folder": ["1"],
        "centroids/xa_habit.csv": [
            "",
            ",".join(habit_header),
            ",".join(map(str, range(20))),
            "x,1,,y",
        ],
        "centroids/XB_genre.csv": ["drama,cluster_id", "1e999,1.5", "2,2", " 3,2"],
        "centroids/xc_genre.csv": ["cluster_id"],
        "centroids/xa_other.csv": ["cluster_id", "1"],
    }
    return [
        (path, *line) for path, lines in files.items() for line in enumerate(lines, 1)
    ]


def _make_vocab_pieces(rng: random.Random) -> list[tuple]:
    pieces = "▁ ▁a a b c ab bc abc ▁ab ca ▁c e cab".split()
    rows = [
        (
            900 - i,
            piece,
            -float(rng.randrange(1, 4)),
            [rng.uniform(-1, 1) for _ in range(32)],
        )
        for i, piece in enumerate(pieces[1:])
    ]
    return rows + [(1, "▁up", -1.0, [0.5] * 32), (2, "▁down", -1.0, [-0.5] * 32)]


def _make_text(rng: random.Random) -> str:
    words = (
        "".join(rng.choices("abcx", k=rng.randrange(1, 7)))
        for _ in range(rng.randrange(9))
    )
    return rng.choice([" ", "\t", "  "]).join(words)


def _make_requests(rng: random.Random) -> list[tuple]:
    payloads = [
        *EDGE_CASE_TEXTS,
        '""',
        '"a,\nb"\r\n\r\nc"a',
        "a,b",
        '"a',
        '"a"b',
        '"a""b"\n',
        "\r\n",
    ]
    payloads += ["\n".join(_make_text(rng) for _ in range(3)) for _ in range(30)] + [
        "cab"
    ] * 20
    rows = []
    for i, payload in enumerate(payloads):
        received_at = datetime(2024, 2, 27, 23, 30, tzinfo=UTC) + timedelta(hours=3 * i)
        delay = rng.choice([0, 1, 86400, 86401, 400_000])
        sent_at = None if i % 7 == 0 else received_at - timedelta(seconds=delay)
        rows.append(
            (
                i,
                sent_at,
                received_at,
                "text/csv",
                rng.choice(["en", "de", None]),
                payload,
            )
        )
    rows += [
        (-1, None, received_at, None, "en", "a"),
        (-2, None, received_at, "Text/CSV", "en", "a"),
    ]
    return rows + rows[::5] + [rows[20]] * 30


def _make_embeddings(rng: random.Random) -> list[tuple]:
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(30)]
    vectors += [vectors[0]] * 15 + [
        [2 * value for value in vectors[1]],
        [1e-30] * 64,
        [1e30] * 64,
    ]
    vectors += [
        None,
        [],
        [0.0] * 64,
        [1.0] * 63,
        *([invalid] + [1.0] * 63 for invalid in (None, nan, inf)),
    ]
    return list(zip(rng.sample(range(-50, 50), len(vectors)), vectors))


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Build all input tables with nulls, duplicates, ties, hot keys and boundary values."""
    rng = random.Random(seed)
    genre_specs = [
        (13, "XA", 1, 1),
        (11, "XA", 2, 1),
        (12, "XA", 3, 2),
        (14, "XA", 4, None),
    ]
    genre_specs += [
        (15, "XA", 5, 3),
        (21, "XB", 1, 4),
        (22, "XB", 2, 5),
        (31, "XC", 1, 6),
    ]
    habit_specs = [
        (52, "XA", 1, 7),
        (51, "XA", 2, 8),
        (53, "XA", 3, 9),
        (61, "XB", 1, 10),
    ]
    names = [
        (12, 'Night, "late" ', "XA"),
        (12, "Zed", "XA"),
        (13, None, "XA"),
        (15, "B", "XB"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(_make_text(rng) for _ in range(30)), *["ab cab"] * 15]
    rng.shuffle(texts)
    return {
        "viewer_profiles": _make_profiles(),
        "title_streams": _make_viewing_rows(rng),
        "label_archive": _labels(rng),
        "unload_lines": _make_unload_lines(),
        "markets": [
            (1, "XA", None, None, 0),
            (2, "XB", 1, 1, 1),
            (4, "XD", 6, None, None),
        ],
        "genre_centroids": [make_centroid("genre", *spec) for spec in genre_specs],
        "habit_centroids": [make_centroid("habit", *spec) for spec in habit_specs],
        "segment_names": [*names, (None, "No id", "XA"), (21, "", "XB")],
        "title_plots": [
            (f"g{n}", None if n % 9 else "Name", "en", t) for n, t in enumerate(texts)
        ],
        "text_requests": _make_requests(rng),
        "concept_pitches": list(
            enumerate([None, "", "🙂", "cab ab", "cab ab", "a c", "bc e"])
        ),
        "encoder_pieces": _make_vocab_pieces(rng),
        "documents": list(enumerate([*texts, "Ｚ 😀 z"])),
        "embeddings": _make_embeddings(rng),
    }


def make_empty_tables() -> dict[str, list]:
    """Build empty input tables, except for the vocabulary, which the encoder requires."""
    return dict.fromkeys(TABLES, []) | {
        "encoder_pieces": _make_vocab_pieces(random.Random(7))
    }
