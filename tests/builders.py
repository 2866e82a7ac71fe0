"""Builders for small test datasets. All posts and malformed records are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from corpuslens.sources.tables import SCHEMAS

START_TIME = datetime(2024, 4, 8, 22, 30, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

LEXICON = {
    "good": 700,
    "bad": -700,
    "superb": 1000,
    "pretty": 250,
    "meh": 0,
    "naïve": -382,
}
MODIFIERS = {"not": -50, "don't": -50, "very": 130, "pretty": 130}
STOP_WORDS = {
    "en": "the a and is i not don't in very",
    "de": "der die und in",
    "es": "el y a",
}

THEMES = [
    "ballot recount turnout polling district envelope queue booth".split(),
    "clinic nurses doctors patients medicine hospital ward fever".split(),
    "train bridge roads tram traffic tunnel fares station".split(),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12345 !!! 🙂",
    "the a and",
    "The GOOD, the bad",
    "It is not very good… and pretty pretty superb",
    "I don’t bad; don't not good 'good' good's o'clock'good",
    "the Well-made café is naïve meh",
    "the no\u00a0break\x0bvertical\x0cfeed\u2028line",
    'the "quoted", back\\slash\r\nand a line\rbreak',
    "der Hund und die Katze the",
    "in a",
    "Привет мир さかな the 𝐧𝐞𝐰𝐬 e\u0301",
    "the #Tag #tag ##double #under_score9 # #é a#b",
    "the x incomprehensibilities see https://example.test/p1",
    "the "
    + " ".join(f"good{chr(97 + n % 23)}{chr(97 + n % 7)} bad the" for n in range(150)),
]


def schema(table: str) -> pa.Schema:
    columns = (column.split() for column in SCHEMAS[table].split(","))
    return pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])


def make_post(tweet_id: int, tweet: str | None, **changes) -> dict:
    """Build a fully populated post, deriving its timestamp, author and location from the ID."""
    created_at = START_TIME + timedelta(minutes=37 * (tweet_id % 200))
    defaults = {
        "tweet_id": tweet_id,
        "created_at": created_at,
        "tweet": tweet,
        "likes": tweet_id * 7 % 13,
        "retweet_count": 0,
        "source": "App",
        "user_id": tweet_id % 4,
        "user_screen_name": "name",
        "user_followers_count": 10,
        "user_location": "Here, there",
        "lat": 1.5,
        "lon": -2.5,
        "country": f"Country {tweet_id % 2}",
        "province": f"Province {tweet_id % 3}",
        "collected_at": created_at + timedelta(minutes=5),
    }
    return defaults | changes


def as_csv(posts: list[dict], line_terminator: str = "\n", header: bool = True) -> str:
    """Serialize posts in the CSV export format."""

    def format_value(value):
        if isinstance(value, datetime):
            return value.strftime("%Y-%m-%d %H:%M:%S")
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    if header:
        writer.writerow(schema("tweets").names)
    writer.writerows([format_value(value) for value in row.values()] for row in posts)
    return buffer.getvalue()


def make_exports(*contents: str, first_id: int = 0) -> list[tuple]:
    return [
        (export_id, START_TIME, content)
        for export_id, content in enumerate(contents, first_id)
    ]


def write_table(path: Path, table: str, rows: list) -> str:
    column_names = schema(table).names
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema(table)), path)
    return str(path)


def write(data_dir: Path, **tables: list) -> str:
    """Write a Parquet dataset. Word lists default to those above; other tables default to empty."""
    word_lists = {
        "sentiment_lexicon": list(LEXICON.items()),
        "sentiment_modifiers": list(MODIFIERS.items()),
        "stop_words": [
            (w, lang) for lang, words in STOP_WORDS.items() for w in words.split()
        ],
    }
    for table in SCHEMAS:
        write_table(
            data_dir / f"{table}.parquet", table, (word_lists | tables).get(table, [])
        )
    return str(data_dir)


def make_edge_case_posts() -> list[dict]:
    posts = [make_post(tweet_id, text) for tweet_id, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *posts,
        *[posts[5]] * 12,
        make_post(
            6,
            "the edited text is bad",
            likes=99,
            collected_at=START_TIME + timedelta(days=3),
        ),
        make_post(
            6,
            "the edited text is good",
            likes=99,
            collected_at=START_TIME + timedelta(days=3),
        ),
        make_post(
            6,
            "the incomplete one",
            country=None,
            collected_at=START_TIME + timedelta(days=4),
        ),
        make_post(0, "the same id and time as a null text"),
        make_post(30, "the good", lat=math.nan),
        make_post(31, "the good", created_at=None, likes=None),
        make_post(32, "the good", created_at=None, likes=3),
        make_post(33, "the good", source="NaN", user_location=" "),
        make_post(
            34,
            "the good",
            created_at=datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
        ),
        make_post(-35, "the superb", likes=None),
    ]


def make_edge_case_tables() -> dict[str, list]:
    """Build small tables covering nulls, duplicates, ties, unusual text and malformed CSV."""
    posts, header = make_edge_case_posts(), as_csv([])
    record = as_csv([make_post(40, "the good news")], header=False)
    edge_case_records = [
        header,
        "\n\r\n \n",
        "1,2,3\n",
        record.replace("\n", ",extra\n"),
        record.replace("40,", "4e1,", 1),
        record.replace("40,", "+40,", 1),
        record.replace("40,", ",", 1),
        record.replace("40,", "99999999999999999999,", 1),
        record.replace("2024-04-09", "2024-04-31"),
        record.replace("1.5", "1d"),
        record.replace("1.5", '"-.5E+1"'),
        record.replace("App", '""'),
        record,
        '41,2024-04-09 10:00:00,"cut off,\nin the middle',
    ]
    ratings = [1, 0, 2, 1, None]
    samples = list(zip(["en", "de", None, "ru"] * 5, EDGE_CASE_TEXTS))
    return {
        "tweets": posts,
        "tweet_exports": make_exports(
            as_csv(posts),
            as_csv(posts[:12], "\r\n").removesuffix("\r\n"),
            "",
            header,
            "\n" + header + "".join(edge_case_records),
            as_csv(posts),
        ),
        "rated_tweets": [
            (n, text, ratings[n % 5]) for n, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
        "language_samples": [
            (n, lang, text) for n, (lang, text) in enumerate(samples * 2)
        ],
        "documents": [
            (n, text, lang) for n, (lang, text) in enumerate(samples + samples[5:8])
        ],
    }


def make_synthetic_posts(count: int, first_id: int = 100) -> list[dict]:
    """Generate English posts with a ``THEMES`` topic chosen by ID and one label-defining word."""
    rng = random.Random(first_id)
    posts = []
    for tweet_id in range(first_id, first_id + count):
        words = [
            rng.choice(["good", "bad", "meh"]),
            *rng.choices(THEMES[tweet_id % 3], k=12),
        ]
        posts.append(make_post(tweet_id, "the " + " ".join(words)))
    return posts


def make_synthetic_tables() -> dict[str, list]:
    """Build tables of posts with learnable topics and labels, mixed with edge cases."""
    posts = make_synthetic_posts(300)
    exported_posts = (
        make_synthetic_posts(200, first_id=1000) + posts[:20] + make_edge_case_posts()
    )
    return {
        "tweets": posts + make_edge_case_posts(),
        "tweet_exports": make_exports(
            as_csv(exported_posts[:50]), as_csv(exported_posts[50:])
        ),
        "rated_tweets": [(p["tweet_id"], p["tweet"], p["tweet_id"] % 3) for p in posts],
    }
