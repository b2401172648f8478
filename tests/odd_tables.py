"""Small edge-case tables for tests. All data, including the malformed text, is synthetic.

Each table is skewed so that one key accounts for about a third of the rows.
"""

import gzip
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from shardwise.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
# Two hours before daylight saving time starts in the US Pacific time zone.
START = datetime(2024, 3, 10)

WORDS = [
    "the",
    "The",
    "THE,",
    "a",
    "a!",
    "a,",
    "é",
    "é",
    "～",
    "😀",
    "x\vy",
    "n\xa0b",
    "--",
]
WORDS += [
    "AB-1",
    "ABCD-12/XY-3",
    "longerword",
    "averylongword!",
    '"q"',
    "ΟΔΟΣ",
    "u v",
    "a.*",
]
KEYS = [
    None,
    "",
    " ",
    "null",
    "A",
    "a",
    "Z",
    "[",
    "k",
    "t",
    "é",
    "～",
    "😀",
    "x,y",
    "x\ty",
]
KEYS += ["two\nlines", "cr\r", "crlf\r\nhere"]


def write_tables(data_dir, tables):
    """Write every table in ``SCHEMAS`` as Parquet, empty unless ``tables`` has rows for it."""
    for name, schema in SCHEMAS.items():
        fields = dict(column.split() for column in schema.split(", "))
        records = [dict(zip(fields, row, strict=True)) for row in tables.get(name, [])]
        arrow_schema = pa.schema(
            {field: ARROW_TYPES[dtype] for field, dtype in fields.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), table_path(data_dir, name)
        )
    return str(data_dir)


def generate_edge_case_rows(seed=5):
    rng = random.Random(seed)
    return {
        "corpus_lines": _corpus_lines(rng),
        "corpus_files": [
            (1, "/in/a", "big.txt", "trade", START),
            (2, "/in/a", "two.txt", "music", START + timedelta(days=1)),
            (3, "", "three.txt", None, START + timedelta(days=1, hours=3)),
            (4, "/in/b", "undated.txt", "trade", None),
            (7, "/in/c", "blank.txt", "music", START),
            (99, "/in/d", "no-lines.txt", "travel", START + timedelta(days=30)),
        ],
        "documents": [
            (1, "a b\r\na\fb\vc", "en", "web", 10),
            (2, "a b", None, "web", 3),
            (3, "a b", None, None, None),
            (4, None, "de", "web", 0),
            (5, " \n", "EN", "web", 2),
        ],
        "raw_files": _raw_files(),
        "tally_lines": _tally_lines(rng),
        "log_lines": _log_lines(rng),
        "text_pairs": _generate_text_pairs(rng),
        "number_pairs": _generate_number_pairs(rng),
        "link_pairs": _generate_link_pairs(rng),
        "vector_pairs": _generate_vector_pairs(rng),
        "job_settings": _generate_job_settings(),
        "side_terms": [
            *(("stop", term) for term in ["the", "the", "A", None, ""]),
            *(("watch", term) for term in ["the", "😀", "😀", "a b", " a"]),
            *(
                ("sayings", term)
                for term in ["the the", " the\tthe ", "the the the", "é", "a.* a"]
            ),
            *(("sayings", term) for term in [None, " ", "not in the corpus"]),
        ],
    }


def _corpus_lines(rng):
    def generate_line():
        words = rng.choices(WORDS + ["the"] * 10, k=rng.randrange(7))
        return "".join(word + rng.choice([" ", " ", "\t", " \f"]) for word in words)

    lines = [(1, i * 3000, generate_line()) for i in range(90)]
    lines += [(1, 2**33 + i, generate_line()) for i in range(10)]
    lines += [(rng.randrange(2, 7), i * 50, generate_line()) for i in range(200)]
    lines += [
        (7, 0, None),
        (7, 5, " \t"),
        (8, 0, "unseen"),
        (8, 9, "\xa0"),
        (-1, 0, "in\nside\rx"),
    ]
    return lines + rng.sample(lines, 15)


def _raw_files():
    files = [
        ("/in/a", "mixed.txt", "a b\r\n\né c\rlast".encode()),
        ("/in/a", "copy + 100%, [é].txt", "a b\r\n\né c\rlast".encode()),
        ("/in/a", "latin.txt", b"caf\xe9 caf\xe8 \xf0\x9f\x98\n\xff\r\r\n"),
        ("/in/a", "_hidden", b"secret"),
        ("/in/b c", ".hidden", b"secret"),
        (
            "/in/b c",
            "two.gz",
            gzip.compress(b"one\r") + gzip.compress(b"\ntwo a,\x0b\x0c\n"),
        ),
        ("/in/b c", "empty.gz", b""),
        ("/in/marked", "bom.txt", "\ufeffx y\n\ufeffx y".encode()),
        ("/in/copying", "b.txt._COPYING_", b"visible"),
        ("/in/equals", "_a=b", b"secret"),
        *(
            ("/in/" + "名" * 99, "字" * 99 + ext, b"plain")
            for ext in (".bz2", ".deflate", ".GZ")
        ),
        ("/in/blank", "nothing.txt", None),
        ("/in/blank", "newline.txt", b"\n"),
    ]
    return [(file_id, *file) for file_id, file in enumerate(files, start=-1)]


def _tally_lines(rng):
    invalid = [
        None,
        "",
        ",5",
        "a",
        "a,",
        "a, 5",
        "a,5 ",
        "a,-5",
        "a,5\n",
        "a,1234567890123",
        "a,٣",
    ]
    valid = [f"{word},{count}" for word in WORDS for count in (0, 7, 999999999999)]
    valid += [",,007", "two\nlines,1"]
    lines = [
        (batch, producer, shard, n_shards, i * 4000, rng.choice(valid + invalid))
        for batch, n_shards in [(1, 1), (2, 4), (3, 0)]
        for producer in ["old", "new", "other"]
        for shard in range(max(n_shards, 1))
        for i in range(40 if batch == 1 else 8)
    ]
    return lines + rng.sample(lines, 20)


def _log_lines(rng):
    def make_line(seconds, visitor):
        timestamp = (START + timedelta(seconds=seconds)).isoformat()
        url = rng.choice(["/a", "/a?x=1&y", "/b?&=&a=b=c&&", "?", "/é?q=?&r=", "/A "])
        status = rng.choice(["200", "399", "400", "503"])
        size = rng.choice(["-", "0", "012"])
        return f"{timestamp}Z\t{visitor}\t{url}\t{status}\t{size}"

    texts = [make_line(rng.randrange(90_000), "crawler") for _ in range(60)]
    texts += [
        make_line(rng.randrange(20_000), f"u{rng.randrange(20)}") for _ in range(100)
    ]
    texts += [
        make_line(seconds, "exact")
        for seconds in (0, 0, 1800, 3601, -(2**31), 1799 - 2**31)
    ]
    times = [
        "2024-02-30T00:00:00Z",
        "2024-06-03T24:00:00Z",
        "2024-06-03T00:00:60Z",
        "2024-06-03",
    ]
    texts += [f"{time}\tu\t/\t200\t1" for time in times]
    suffixes = [
        "\t/\t200\t1",
        "u\t\t200\t1",
        "u\t/\t20\t1",
        "u\t/\t٢٠٠\t1",
        "u\t/\t200\t1\n",
    ]
    suffixes += [
        "u\t/\t200\t-1",
        "u\t/\t200\t1234567890123",
        "u\t/?a\t500\t1\t",
        "u\t/?a=1",
    ]
    texts += [f"2024-06-03T00:00:00Z\t{suffix}" for suffix in suffixes] + [
        None,
        "",
        "# why?\ta=1",
    ]
    lines = [
        (n % 3, n // 6, text, START + timedelta(minutes=n))
        for n, text in enumerate(texts)
    ]
    return lines + [
        (*line[:3], START + timedelta(days=1)) for line in rng.sample(lines, 20)
    ]


def _generate_text_pairs(rng):
    values = [None, 0, 1, -1, 5, 5, 2**31, -(2**31) - 1, 2**53 + 1]
    pairs = []
    for i in range(300):
        written_at = START + timedelta(
            minutes=rng.choice([0, 0, 150, rng.randrange(4000)])
        )
        delay = timedelta(
            microseconds=rng.choice([-5, 0, 3600 * 10**6, 3600 * 10**6 + 1, 10**11])
        )
        pairs.append(
            (
                i // 2,
                rng.choice(["/in/a", "/in/a", "/in/b", "/in/ab", "/in/B é"]),
                rng.choice(KEYS + ["hot"] * 9),
                rng.choice(values),
                None if i % 11 == 0 else written_at,
                written_at + delay,
            )
        )
    pairs.append((1000, "/in/lonely", "only here", None, START, START))
    return pairs + rng.sample(pairs, 20) + pairs[:1] * 30


def _generate_number_pairs(rng):
    keys = [
        None,
        7,
        -1,
        -1007,
        1000,
        2**32 + 1,
        2**32 + 7,
        2**63 - 1,
        -(2**63),
    ] + [0] * 4
    values = [None, 0, 27, -7, -10, 2**31 - 1, -(2**31)]
    return [(rng.choice(keys), rng.choice(values)) for _ in range(200)] + [
        (55, None),
        (56, 3),
    ]


def _generate_link_pairs(rng):
    weights = [None, -3, 0, 1, 1, 2, 3, 50]
    links = [
        (rng.randrange(30), rng.randrange(30), rng.choice(weights)) for _ in range(90)
    ]
    links += [(node, 5, 40) for node in range(60)]
    links += [(node + 1, node, 1) for node in range(59, 80)]
    cycle = [(100, 101, 0), (101, 102, 0), (102, 100, 0), (103, 100, 2**31 - 1)]
    edge_cases = [
        (200, 200, 1),
        (None, 300, 1),
        (301, None, 1),
        (None, None, None),
        (-(2**63), 9, 1),
    ]
    return links + cycle + edge_cases + [(400, 401, 4), (400, 401, -4)] + links[:10]


def _generate_vector_pairs(rng):
    def generate_vector():
        centre = rng.choice([-3, 0, 0, 4])
        return [centre + rng.gauss(0, 1) for _ in range(7)] + [1.0]

    vectors = [generate_vector() for _ in range(80)] + [[0.5] * 7 + [1.0]] * 40
    vectors += [None, [], [1.0] * 7, [1.0] * 9]
    vectors += [
        [1.0] * 7 + [last] for last in (None, float("nan"), float("inf"), -float("inf"))
    ]
    return [(-i, v, rng.choice([0, 1, 1, None, 2])) for i, v in enumerate(vectors)]


def _generate_job_settings():
    jobs = {
        "plain/name é": ("/in/a,/in/B é,/in/a", "/out", "007", "TRUE"),
        "defaults": ("/in/ab", "/in/a", None, ""),
        "unsorted": ("/in/b", "/out", "2", "true"),
        "spaced": ("/in/a, /in/b", "/out", "1", None),
        "trailing comma": ("/in/a,", "/out", "1", None),
        "within": ("/in/a", "/in/a/out", "1", None),
        "around": ("/in/a", "/in/", "1", None),
        "no input": ("", "/out", "1", None),
        "no output": ("/in/a", None, "1", None),
        "too many": ("/in/a", "/out", "10000", None),
        "signed": ("/in/a", "/out", "+2", None),
    }
    names = [
        "mapred.input.dir",
        "mapred.output.dir",
        "mapred.reduce.tasks",
        "mapred.sort.disable",
    ]
    settings = [("defaults", "mapred.reduce.tasks", "5")]
    settings += [
        (job, *setting)
        for job, values in jobs.items()
        for setting in zip(names, values)
    ]
    return [(i, *setting) for i, setting in enumerate(settings)]
