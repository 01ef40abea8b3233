"""Builders for small test input datasets. All data, including malformed records, is synthetic."""

import os
import random
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from pagetrawl.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_WORDS = "glopim vusul il oth brask braske brisk tolo tolom toloma kedra wim zun pash".split()


def get_sample_dir():
    """Return the sample data directory, which only some tests require."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def page(title, text=""):
    """Build a well-formed page record; ``text`` is inserted as raw XML without escaping."""
    return f"<page><title>{escape(title)}</title><revision><text>{text}</text></revision></page>"


def at(minutes=0, microseconds=0):
    return datetime(2024, 3, 4, tzinfo=UTC) + timedelta(
        minutes=minutes, microseconds=microseconds
    )


def write_input_table(path, table_name, rows):
    """Write tuples as a Parquet file with the schema of the named input table."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_input_tables(data_dir, **tables):
    """Write all input tables; any that are not provided are written empty."""
    for table_name in SCHEMAS:
        write_input_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def add_row_numbers(rows):
    return [
        (i, *row) if isinstance(row, tuple) else (i, row)
        for i, row in enumerate(rows, 1)
    ]


def make_dump_rows(records):
    return [(i, f"part-{i % 3}.xml", record) for i, record in add_row_numbers(records)]


def _make_typical_pages(rng):
    for i in range(70):
        links = [
            f"[[p{rng.randrange(75)}|{rng.choice(_WORDS)}]]"
            for _ in range(rng.randrange(5))
        ]
        links += ["[[Hub]]"] * (i % 3) + [f"[[Category:C{i % 6}]]"] * (i % 2)
        yield page(
            f"p{i}",
            " ".join(["il", *rng.choices(_WORDS, k=rng.randrange(1, 25)), *links]),
        )


def _make_edge_case_records():
    malformed = [None, "", " \t", "<page><title>Cut", "</dump>"]
    malformed += [page("Amp", "a & b"), page("E", "&nbsp;")]
    markup_cases = [
        "<page/>",
        "<title>root element</title>",
        '<?xml version="1.0" encoding="ISO-8859-1"?>' + page("édith", "é il [[édith]]"),
        "<w:page><w:title>pre</w:title><title>fixed</title>"
        "<w:text>il</w:text><text>oth</text></w:page>",
        "<page><title>Noted</title><comment>[[Hub]] [[spl</comment><text>it]] il</text></page>",
        page(
            "Mixed",
            "br<b>a</b>sk<br/>e <!-- [[Hidden]] --><![CDATA[<x> &amp;]]> &amp;lt; &#91;[p1]]",
        ),
        page(
            "Wide",
            "😀 il\xa0oth 😀😀 é İl \N{KELVIN SIGN}edra wim7zun\t&#10;&#13; glopim vusul",
        ),
        page(
            "Links",
            "[[#top]] [[|]] [[ p1]] [[p1 ]] [[a|b [[c]]]] [[Hub|]] [[hub#x|y|z]] [[two_ words]]",
        ),
        page("Open", "[[[p2]] [[never closed] [[p3]] [[two   words]] [[]] [[p4"),
        page("Same", "Il, il il - IL oth il"),
        page("Same", "Il, il il - IL oth il"),
        page(" same ", "[[p5]] two words two words"),
        page("", "#REDIRECT [[Hub]]"),
        page("Digits", "1848 - 1907"),
    ]
    titles = ["ßeta", "two words", "Two-Words", "a\tb", "\ufeffmarked"]
    titles += ['q"u;o/t\\e & c', "ǆ", "😀", "Ω"]
    title_cases = [page(title, f"glopim vusul [[{escape(title)}]]") for title in titles]
    title_cases.append(
        page("line break", "glopim vusul").replace("line break", "line&#10;&#13;break")
    )
    redirect_chain = [
        page(f"R{i}", f"#ReDiReCt{' ' * (i % 2)}[[r{i + 1}|x]]") for i in range(11)
    ]
    redirect_targets = {"R11": "Hub", "L0": "L1", "L1": "L2", "L2": "L1", "Me": "Me"}
    redirect_targets |= {"Lost": "Gone", "Top": "#top"}
    redirects = [
        page(title, f"#REDIRECT [[{target}]]")
        for title, target in redirect_targets.items()
    ]
    redirects += [
        page("R3", "a later page of a redirect's title"),
        page("p7", "#REDIRECT [[Hub]]"),
    ]
    category_parents = {
        "C1": "C3",
        "C3": "C5",
        "C5": "C1 Root",
        "Root": "Root",
        "Bare": "",
    }
    categories = [
        page(
            f"Category:{name}",
            " ".join(f"[[Category:{parent}]]" for parent in parents.split()),
        )
        for name, parents in category_parents.items()
    ]
    link_cycle = [page(f"Ring {i}", f"[[Ring {(i + 1) % 13}]]") for i in range(13)]
    hub = page(
        "Hub", "glopim vusul glopim vusul [[p1]] [[p2]] [[R0]] [[L0]] [[Lost]] [[Hub]]"
    )
    return [
        *malformed,
        *markup_cases,
        *title_cases,
        *redirect_chain,
        *redirects,
        *categories,
        *link_cycle,
        hub,
    ]


def _make_edit_rows():
    changes = [
        (2, "put", 5, page("Renamed", "glopim vusul [[Hub]]")),
        (2, "put", 1, page("Overtaken", "zun [[p9]]")),
        (3, "delete", 9, None),
        (3, "put", 8, page("Too late", "wim")),
        (4, "delete", 2, page("Ignored", "il")),
        (4, "put", 3, page("p3", "back again [[p0]] [[p0]]")),
        (5, "put", 4, page("Tie one", "tolo")),
        (5, "put", 4, page("Tie two", "")),
        (6, "put", 7, "<page>"),
        (6, "put", 7, None),
        (7, "move", 7, page("Unknown kind", "il")),
        (900, "put", 1, page("Gone", "brand new words [[Lost]]")),
        (901, "delete", 1, None),
    ]
    rows = [
        (edit_id, doc_id, operation, at(event_minute), at(10 + edit_id), xml)
        for edit_id, doc_id, operation, event_minute, xml in add_row_numbers(changes)
    ]
    return rows + rows[::4]


def _make_export_lines():
    first_export = {
        "raw": [
            "1\tGlopim 😀 vusul glopim",
            "2\t",
            "10\til oth",
            "007\til",
            "3\told",
            "3\tIL il",
            "\tx",
            None,
        ],
        "id-title-map": ["1\tOne", "2\t", "3", "10\ta\tb", "007\tPadded"],
        "rank": ["1\t2.5E-4", "3\t0.5", "3\tn/a", "10\t", "2\t1 "],
        "index": [
            "glopim\t0.7\t1;0.5;15,0/2;2.5E-1;999999999999999999/4;0./x;1;1",
            "vusul\t0.69\t1;0.1;0/1;0.25;9/2;1;0,,1/2;1.0;3/-1;1;1",
            "il\t0.0\t10;0.5;0/3;1.0;0,3/007;1.0;0/99;1;5",
            "il +1\t0.9\t1;0.5;0",
            "oth\t0.7\t",
            "É\t0.7\t10;1;0/",
            "wim\t0.1",
        ],
        "map": ["One\t1"],
    }
    second_export = {
        "index": ["glopim\t0.2\t1;0.5;0", "vusul\t0.4\t1;0.5;7"],
        "rank": ["1\t1"],
    }
    long_term = "é" + "ab" * 300
    third_export = {
        "raw": [f"{doc_id}\t{'😀 ' * 127}{long_term} Il" for doc_id in range(3)],
        "index": [
            f"{long_term}\t0.0\t0;1;254/1;1;256/2;1;254,510",
            "il\t0.1\t0;1;856/1;1;857",
        ],
    }
    return add_row_numbers(
        (export_id, folder, line)
        for export_id, folders in (
            (1, first_export),
            (2, second_export),
            (3, third_export),
        )
        for folder, lines in folders.items()
        for line in lines
    )


def make_edge_case_tables():
    """Build input tables covering every edge case the library supports."""
    rng = random.Random(5)
    dump = make_dump_rows([*_make_typical_pages(rng), *_make_edge_case_records()])
    dump += [(-7, "low.xml", page("Negative", "zun pash"))]
    dump += [(2**63 - 1, "high.xml", page("Huge", "zun"))]
    queries = [None, "", " \t", "glopim vusul", "VUSUL\tGlopim\n", "il il", "il il oth"]
    queries += [
        "il\xa0oth",
        "c++",
        "nowhere il",
        "il -oth",
        "il -il",
        "-il",
        "il -",
        "il --oth",
    ]
    queries += ["tolo*", "br* brask", "*", "to**", "\x01il\x01", "\N{KELVIN SIGN}edra"]
    queries += ["two words", "huge negative", "hub", "zun"]
    queries += [
        "brsak",
        "bask",
        "tolomx",
        "wmi",
        "x",
        "braks il",
        "ring ring",
        "redirect r",
    ]
    queries += [" ".join(rng.sample(_WORDS, rng.randrange(1, 4))) for _ in range(15)]
    search_events = [
        (1, at(0)),
        (1, at(30)),
        (1, at(60, 1)),
        (1, at(60, 1)),
        (None, at(59)),
    ]
    search_events += [
        (rng.choice([2, 2, 2, 3, 4, None]), at(rng.randrange(600))) for _ in range(120)
    ]
    arrival_lags = [timedelta(minutes=minutes) for minutes in (0, 0, 10, 11, 900)]
    search_log = add_row_numbers(
        (
            user_id,
            event_time,
            event_time + rng.choice(arrival_lags),
            rng.choice(queries),
        )
        for user_id, event_time in search_events
    )
    visit_delays = [
        timedelta(microseconds=n) for n in (-1, 0, 1999, 600_000_000, 600_000_001)
    ]
    visits = add_row_numbers(
        (
            search[0] + rng.choice([0, 0, 0, 1000]),
            rng.randrange(1, 160),
            rng.choice([None, 0, 1, 2, 7]),
            search[2] + rng.choice(visit_delays),
            at(rng.randrange(900)),
            rng.choice([None, 0, 40]),
        )
        for search in rng.choices(search_log, k=90)
    )
    grades = [None, -1, 0, 1, 2, 3, 4]
    labels = add_row_numbers(
        (
            query,
            rng.randrange(1, 80),
            rng.choice(grades),
            "test" if i % 3 == 0 else "train",
        )
        for i, query in enumerate(queries[1:])
        for _ in range(12)
    )
    topic_names = ["art's", "law", "", None]
    splits = ["train", "test"]
    topics = [
        (rng.randrange(1, 160), rng.choice(topic_names), rng.choice(splits))
        for _ in range(50)
    ]
    lines = [None, "", "1\tIl oth il", "1\tIl oth il", "1\t😀 oth", "2\t", "3\ta\tb"]
    lines += ["4\twim\t\t", "x\til"]
    lines += [
        "005\til",
        "5\t1848",
        "-6\til",
        "1234567890123456789\til",
        "7\tbroken\n8\tin two",
    ]
    texts = [None, "", "1 2", "\x01 A\t\n b😀c\xa0d \x0b", "Éa", "Éa", "ab " * 900]
    return {
        "wiki_dump": dump,
        "page_edits": _make_edit_rows(),
        "documents": add_row_numbers(texts),
        "doc_lines": add_row_numbers(lines),
        "export_lines": _make_export_lines(),
        "search_queries": add_row_numbers(queries),
        "search_log": search_log + search_log[::9],
        "result_visits": visits + visits[::7],
        "relevance_labels": labels,
        "page_topics": topics + topics[:5] + [(71, "unfounded", "train")],
    }


def make_uniform_tables():
    """Build tables whose pages have no links and the same single term, so every vector is zero."""
    return {
        "wiki_dump": make_dump_rows([page("One", "il"), page("Two", "il IL")]),
        "search_queries": add_row_numbers(["il", "il il", "i*"]),
        "search_log": [(1, None, at(), at(), "il")],
        "relevance_labels": add_row_numbers(
            [("il", 2, 3, "train"), ("il il", 1, 1, "test")]
        ),
        "page_topics": [(1, "law", "train")],
    }
