"""Builders for small edge-case datasets. All texts and secrets are synthetic."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "_row",
    "_fields",
    "size",
    "score",
    "copies",
    "shard",
    "rule",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two WORDS",
    "It's   we'll\n\n they'RE 'd don’t  \t",
    "no\u00a0break\u2003spaces\u3000\x1c\x85\u200b here\x00",
    "ΟΔΥΣΣΕΥΣ İstanbul ẞ e\u0301 \u212a ǅ ½ ²³ Ⅷ ١٢٣ 12345",
    "日本語のテキスト 👩‍👩‍👧 🙂🙂 𝒜𝒷𝒸 \U00011f04 \U0002ebf0 \U00010940 \U0010ffff",
    "<|endoftext|> a <|startoftext|>b<|endoftext|><|endoftext|> <|ENDOFTEXT|> </w> x</w>",
    "a" * 3001 + " " + "=" * 999 + " " + "ab" * 700 + " " * 300,
]


def make_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo ber gen äl ção".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ".\n"]) for word in words
    ).strip()


def make_edge_case_documents() -> list[tuple]:
    texts = [make_prose(i, 5 + i * 7 % 200) for i in range(60)] + EDGE_CASE_TEXTS
    texts += [make_prose(100, 150_000), *[make_prose(101, 80)] * 25]
    texts += [f"{make_prose(102, 900)} ending {i}" for i in range(12)]
    texts += [f"{make_prose(103, 40)} password = 'made-up-value' {make_prose(104, 9)}"]
    texts += [f"{make_prose(105, 40)}. You are an idiot. {make_prose(106, 9)}"]
    sources = ["web", "web", "books", "Zines", None, "é", "web"]
    rows = [
        (i, t, "en", sources[i % 7], t and len(t) or 0) for i, t in enumerate(texts)
    ]
    return rows + [
        rows[3],
        rows[3],
        rows[73],
        (4, make_prose(200, 30), None, "books", None),
        (-5, make_prose(201, 30), "en", "web", 1),
        (None, make_prose(202, 30), "en", "web", 1),
        (None, make_prose(101, 80), "en", "web", 1),
        (500, "", "en", "blank", 0),
        (None, None, None, None, None),
    ]


def vectors(n: int, dim: int, seed: int = 0) -> list[tuple[int, list[float]]]:
    """Generate random vectors whose components are exactly representable as float32."""
    rng = random.Random(seed)
    return [
        (i, [round(rng.gauss(0, 1) * 4096) / 4096 for _ in range(dim)])
        for i in range(n)
    ]


def make_edge_case_embeddings() -> list[tuple]:
    rows = vectors(450, 9)
    return [
        *rows,
        *((1000 + i, rows[100][1]) for i in range(150)),
        rows[7],
        rows[200],
        (None, rows[0][1]),
        (2000, None),
        (2100, [None] * 9),
        (2200, [math.nan] * 9),
        (2201, [1.0] * 8 + [-math.inf]),
        (2300, [0.0] * 9),
        (2400, [2.0, 1.0]),
        (2401, []),
        (-100, [3.0] * 9),
    ]


def make_edge_case_pages() -> list[tuple]:
    urls = [None, "", "example.net/en/", "://", "http://", "x://NET/"]
    urls += ["http://a.net", "a://b://net/"]
    hosts = [
        "example.net",
        "WWW.Example.NET",
        "badexample.net",
        "example.com",
        "a.org",
        "planet",
    ]
    hosts += [
        "example.com:80",
        "me@example.com",
        "É.org",
        "net.evil.io",
        "line\nbreak.net",
        ".net",
    ]
    paths = [
        "/",
        "/en/",
        "/en",
        "/EN/x",
        "/de/1?q=/",
        "?/en/",
        "#/fr/",
        "/fr/é\n",
        "/x/.net/en/",
    ]
    urls += [f"https://{host}{path}" for host in hosts for path in paths]
    rows = list(enumerate([*urls, "http://long.net/" + "x/" * 50_000]))
    return [*rows, rows[9], (None, urls[9])]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    labels = [(i, 0) for i in range(60)] + [
        (111, 1),
        (111, 1),
        (None, 1),
        (61, None),
        (999, 1),
    ]
    return {
        "documents": make_edge_case_documents(),
        "labels": labels,
        "pages": make_edge_case_pages(),
        "embeddings": make_edge_case_embeddings(),
    }


def write(data_dir, **tables: list[tuple]) -> str:
    """Write every table with the conflicting columns appended. Omitted tables are empty."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "x")
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) | extra_columns for row in tables.get(name, [])]
        arrow_schema = pa.schema(
            schema | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
        )
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
