"""Builders for small test datasets. All names, text and data corruption are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame, SparkSession

from threadloom.sources.tables import SCHEMAS

OCTOBER_2020 = 1601510400

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}


def make_arrow_table(ddl_or_table: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    fields = (
        column.replace("`", "").split()
        for column in SCHEMAS.get(ddl_or_table, ddl_or_table).split(",")
    )
    schema = pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in fields})
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, ddl_or_table: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame whose schema is given by a DDL string or an input table name."""
    return spark.createDataFrame(make_arrow_table(ddl_or_table, rows))


def write_tables(output_dir: Path, tables: Mapping[str, list]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def pack(content: bytes, window_log: int = 0) -> bytes:
    """Compress to one zstd frame, streaming so it declares a window size but no content size."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=window_log, write_checksum=True
    )
    compressor = zstandard.ZstdCompressor(compression_params=parameters).compressobj()
    return compressor.compress(content) + compressor.flush()


def write_dump(path: Path, content: bytes | Iterable[Mapping | str]) -> Path:
    """Write records or raw lines to a zstd-compressed dump. Bytes are written unchanged."""
    if not isinstance(content, bytes):
        lines = (
            line if isinstance(line, str) else json.dumps(line) for line in content
        )
        content = pack("".join(f"{line}\n" for line in lines).encode())
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def records(community: str, count: int, **fields) -> list[dict]:
    return [
        {
            "id": f"{community}{i}",
            "subreddit": community,
            "author": f"author{i % 3}",
            "created_utc": OCTOBER_2020 + i,
            "score": i,
            **fields,
        }
        for i in range(count)
    ]


def make_skewed_tables(seed: int = 7) -> dict[str, list]:
    """Generate random tables where a third of rows share a community, thread, parent or file."""
    rng = random.Random(seed)

    def sample_skewed(values: list):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    communities = [
        "harbor_talk",
        "Harbor_Talk",
        "_x",
        "007",
        "a_comments",
        "é",
        "🙂",
        "～",
        "",
        None,
    ]
    authors = [
        "bot",
        "[deleted]",
        None,
        "",
        "Ash",
        "ash",
        "🙂",
        "～",
        *(f"u{n}" for n in range(25)),
    ]
    vocabulary = [
        "ballot",
        "BALLOT",
        "ballots",
        "café",
        "CAFÉ",
        "cafe",
        "harvest,",
        "x_harvest",
    ]
    vocabulary += ["茶港", "3.5", "so-so\n", "the", "the"]
    urls = [
        "https://www.a.example/x",
        "HTTP://WWW.A.example:80?q",
        "http://",
        "/r/x",
        "",
        None,
    ]
    urls += [
        "https://www.www.b.example#top",
        "ftp://c.example",
        "https://www./",
        " http://d.example",
    ]

    def make_timestamp():
        start = sample_skewed(
            [OCTOBER_2020, 1604188800, 1609459200, 1577836800, 1640995200, 0]
        )
        return maybe_null(
            start
            + sample_skewed([1, 0, -1, 1800, 1801, 3600, 3601, 7 * 86400, -28 * 86400])
        )

    def make_text():
        words = " ".join(rng.choices(vocabulary, k=rng.randrange(8)))
        return rng.choice([words] * 7 + ["[deleted]", "[removed]", None])

    def make_common_fields() -> dict:
        return {
            "subreddit": sample_skewed(communities),
            "author": sample_skewed(authors),
            "created_utc": make_timestamp(),
            "score": maybe_null(rng.randint(-3, 6)),
            "author_flair_text": rng.choice(
                ["Red", " red ", "\tred", "BLÜ", " ", "", None]
            ),
        }

    thread_ids = [f"t3_{n}" for n in range(70)]
    comment_ids = [f"t1_{n}" for n in range(450)]
    submissions = [
        {
            **make_common_fields(),
            "id": rng.choice(thread_ids[:60] + comment_ids[:3]),
            "is_self": maybe_null(rng.random() < 0.3),
            "title": make_text(),
            "selftext": make_text(),
            "url": sample_skewed(urls),
            "num_comments": maybe_null(rng.randint(-1, 5)),
            "over_18": maybe_null(False),
        }
        for _ in range(100)
    ]
    comments = [
        {
            **make_common_fields(),
            "id": rng.choice(comment_ids),
            "link_id": maybe_null(sample_skewed(thread_ids)),
            "parent_id": maybe_null(sample_skewed(thread_ids + comment_ids + ["5"])),
            "controversiality": rng.choice([0, 0, 0, 1, 2, None]),
            "distinguished": rng.choice(["moderator", "Moderator", "admin", None]),
            "body": make_text(),
        }
        for _ in range(550)
    ]
    cycles = {"t1_self": "t1_self", "t1_p": "t1_q", "t1_q": "t1_p", "t1_tail": "t1_p"}
    chain = {f"t1_deep{n}": f"t1_deep{n - 1}" if n else "t3_1" for n in range(40)}
    comments += [
        {**make_common_fields(), "id": id, "parent_id": parent_id}
        for id, parent_id in (cycles | chain).items()
    ]

    def make_line(kind: str) -> str:
        row = dict(rng.choice(submissions if kind == "submissions" else comments))
        row["id"] = maybe_null(
            rng.choice([row["id"][3:], row["id"][3:], f"new{rng.randrange(20)}"])
        )
        row["retrieved_on"] = rng.choice([1, 2, "2", None])
        if rng.random() < 0.5:
            row |= {
                "score": rng.choice(["12", 12.0, 12.5, True, "many", "", 10**20, [1]]),
                "hidden": rng.choice([0, 1, 2, "true", "maybe"]),
                "score_hidden": rng.choice([False, "0", None]),
                "edited": rng.choice([True, False, 1600000000.0, "soon"]),
                "gildings": rng.choice([{}, {"gid_1": "2", "id": "inner"}, None, 3]),
                "all_awardings": rng.choice([[], [{"id": "a"}, None], None, {}]),
            }
        valid_json = json.dumps(row, ensure_ascii=rng.random() < 0.5)
        return rng.choice(
            [valid_json] * 30
            + [
                f"{valid_json}\r",
                valid_json[:-9],
                valid_json * 2,
                "",
                " \t",
                "[1]",
                "null",
            ]
        )

    dump_communities = ["harbor_talk", "_x", "007", "a_comments", "kites"]
    files = [
        f"dumps/{delivery}/vol01/{name}_{kind}.zst"
        for delivery in ("main", "extra")
        for name in dump_communities
        for kind in ("comments", "submissions")
    ]
    unexpected_files = [
        "dumps/main/vol01/kites_wiki.zst",
        "dumps/main/vol01/harbor_talk_comments.zst.tmp",
    ]
    unexpected_files += ["dumps/notes.zst", "dumps/main/.trash/kites_submissions.zst"]
    lines, last_line_no = [], {}
    for _ in range(400):
        file = sample_skewed(
            [*files[:-1], unexpected_files[0], "dumps/main/vol01/unlisted_comments.zst"]
        )
        last_line_no[file] = last_line_no.get(file, -1) + 1
        lines.append(
            (file, last_line_no[file], make_line(file[:-4].rpartition("_")[2]))
        )

    def make_content(kind: str) -> bytes:
        return "\n".join(make_line(kind) for _ in range(15)).encode()

    payloads = {
        "_x_comments": pack(make_content("comments") + b"\n"),
        "with space_comments": pack(make_content("comments")),
        "kites_comments": pack(b'{"id":"caf\xc3') + pack(b'\xa9"}\n{"id":"\xff"}\n\n'),
        "kites_submissions": pack(make_content("submissions")),
        "cut_comments": pack(make_content("comments"))
        + pack(make_content("comments"))[:-5],
        "html_submissions": b"<html>try again</html>",
        "nothing_comments": b"",
        "quiet_comments": pack(b""),
        "kites_wiki": pack(b"a\rb\n"),
    }
    return {
        "forum_submissions": submissions + rng.sample(submissions, 10),
        "forum_comments": comments + rng.sample(comments, 40),
        "dump_files": [
            (file, rng.choice([0, 50, 50, 900]), 100)
            for file in files + unexpected_files
        ],
        "dump_lines": lines,
        "dump_archives": [
            (f"inbox/vol01/{name}.zst", i, payload)
            for i, (name, payload) in enumerate(payloads.items())
        ],
        "loaded_files": [
            (files[1], 99),
            (files[2], 99),
            (files[2], 100),
            (f"./{files[3]}", 5),
        ],
        "community_lists": [
            ("study", " harbor_talk\r\n_x\tunknown 007 _x Kites "),
            ("broad", "kites kites gone " * 4 + " ".join(dump_communities)),
            ("blank", " \n"),
        ],
        "month_requests": [
            (1, "harbor_talk", 2020, 10, None),
            (2, "harbor_talk", 2020, 10, 0),
            (3, "harbor_talk", 2020, 12, -30),
            (4, "007", 1970, 1, 60),
            (5, "harbor_talk", 2020, 13, 0),
            (6, None, 2020, 10, 0),
            (7, "unknown", 9998, 12, 0),
            (8, "harbor_talk", None, 1, 0),
            (-9, "", 2020, 10, 2**31 - 1),
        ],
        "study_authors": [
            *[
                ("bot", None),
                ("bot", "007"),
                ("Ash", "harbor_talk"),
                ("Ash", "harbor_talk"),
            ],
            *[
                ("", None),
                (None, None),
                ("nobody", None),
                ("u1", "_x"),
                ("u1", "harbor_talk"),
            ],
        ],
        "wanted_ids": [
            (id,)
            for id in [
                None,
                "T1_5",
                " t1_5",
                "5",
                *thread_ids[:9],
                *comment_ids[:50] * 2,
            ]
        ],
    }
