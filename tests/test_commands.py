"""End-to-end tests of the CLI batch jobs on five synthetic pages."""

import shutil

import pytest
from pytest import approx

from pagetrawl import cli
from tests.comparison import check_plan, rows_of
from tests.tables import make_dump_rows, add_row_numbers, page, write_input_table

PAGES = [
    page("scala", "Scala is a  [[java]] [[Java|lang]] language"),
    page(" java ", "links [[scala#History]] and [[missing]]"),
    page("sink", "no links here, see Scala"),
    page("self", "[[self]] [[scala]] [[#top]] scala scala"),
    page("empty"),
]
EXPECTED_RANKS = {
    "1": 0.42429641,
    "2": 0.40574312,
    "4": 0.07905138,
    "3": 0.04545455,
    "5": 0.04545455,
}

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    cli.main(list(map(str, args)))


def read_tsv_rows(directory):
    part_files = sorted(directory.glob("part-*"))
    return [
        line.split("\t")
        for path in part_files
        for line in path.read_text("utf-8").splitlines()
    ]


@pytest.fixture(scope="module")
def dump(tmp_path_factory):
    path = tmp_path_factory.mktemp("input") / "dump.parquet"
    return write_input_table(
        path, "wiki_dump", make_dump_rows([*PAGES, "<page>", None])
    )


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory, dump):
    queries_path = tmp_path_factory.mktemp("input") / "queries.parquet"
    write_input_table(
        queries_path,
        "search_queries",
        add_row_numbers(["scala", "scala java", "scala nothere", "c++"]),
    )
    output_dir = tmp_path_factory.mktemp("output")
    run("run", dump, queries_path, output_dir)
    return output_dir


def test_export_matches_documented_format(output):
    export_dir = output / "export"
    assert (
        dict(read_tsv_rows(export_dir / "raw"))["1"]
        == "Scala is a [[java]] [[Java|lang]] language"
    )
    assert dict(read_tsv_rows(export_dir / "map"))["Java"] == "2"
    assert dict(read_tsv_rows(export_dir / "id-title-map"))["5"] == "Empty"
    index = {
        term: (float(idf), postings)
        for term, idf, postings in read_tsv_rows(export_dir / "index")
    }
    assert index["java"] == (approx(0.69897), f"1;{2 / 7};13,22")
    assert sorted(index["links"][1].split("/")) == ["2;0.2;0", "3;0.2;3"]
    ranks = [
        (doc_id, float(score)) for doc_id, score in read_tsv_rows(export_dir / "rank")
    ]
    assert ranks == [
        (doc_id, approx(score)) for doc_id, score in EXPECTED_RANKS.items()
    ]


def test_bad_records_are_quarantined_with_a_reason(spark, output):
    quarantine_df = spark.read.parquet(f"{output}/export/quarantine").select(
        "doc_id", "reason", "page_xml"
    )
    assert sorted(rows_of(quarantine_df)) == [
        (6, "malformed", "<page>"),
        (7, "missing", None),
    ]


def test_hits_match_hand_computed_scores_and_snippets(spark, output):
    hits = spark.read.parquet(f"{output}/hits").orderBy("query_id", "hit_no").collect()
    assert [(hit.query_id, hit.doc_id) for hit in hits] == [
        (1, 1),
        (1, 2),
        (1, 4),
        (1, 3),
        (2, 1),
    ]
    expected_scores = [0.82728892, 0.82172294, 0.72371542, 0.71363636, 0.8256446]
    assert [hit.score for hit in hits] == approx(expected_scores)
    assert hits[-1].snippets == [
        "Scala is a [[java]] [[Java|lang]]",
        "ala is a [[java]] [[Java|lang]] languag",
        "Scala is a [[java]] ",
    ]


def test_search_prints_top_hits(output, capsys):
    run("search", output / "tables", "Scala scala links", "--hits", 1)
    heading, *snippets = map(str.strip, capsys.readouterr().out.splitlines())
    assert heading.startswith("1. Java (score 0.8057016")
    assert snippets == ["links [[scala#Histor", "links [[scala#History]] and"]


def test_merged_exports_get_new_doc_ids(output, tmp_path):
    run("load", tmp_path / "tables", output / "export", output / "export")
    run("merge", tmp_path / "tables", tmp_path / "merged")
    index = {
        term: postings
        for term, _, postings in read_tsv_rows(tmp_path / "merged" / "index")
    }
    assert index["links"] == "1;0.2;0/2;0.2;3/6;0.2;0/7;0.2;3"


def test_individual_steps_accept_plain_text_and_overwrite_outputs(output, tmp_path):
    export_dir = shutil.copytree(output / "export", tmp_path / "export")
    xml_path = tmp_path / "dump.xml"
    xml_path.write_text(f"{page('a&b', 'one')}\n<cut\n{page('c', 'one two')}\n")
    run(
        "preprocess",
        xml_path,
        export_dir / "raw",
        export_dir / "map",
        export_dir / "id-title-map",
    )
    ids_by_title = dict(read_tsv_rows(export_dir / "map"))
    (export_dir / "map" / "stray").write_text("no id\nC\t8\t9\n")
    run("index", export_dir / "raw", export_dir / "index")
    run("rank", xml_path, export_dir / "map", export_dir / "rank")
    assert dict(read_tsv_rows(export_dir / "raw")) == {
        ids_by_title["A&b"]: "one",
        ids_by_title["C"]: "one two",
    }
    assert sorted(row[0] for row in read_tsv_rows(export_dir / "index")) == [
        "one",
        "two",
    ]
    assert read_tsv_rows(export_dir / "rank") == [
        [doc_id, "0.5"] for doc_id in sorted(ids_by_title.values())
    ]


def test_rejects_output_dir_containing_input(tmp_path):
    with pytest.raises(ValueError, match="would replace"):
        run("index", tmp_path / "raw", tmp_path)


def test_report_writes_plan_output_and_persists_table(spark, awkward, tmp_path):
    output_dir = tmp_path / "rows"
    table_dir = tmp_path / "kept"
    run("report", "champion_lists", awkward.data_dir, output_dir, "--keep", table_dir)
    for path in (output_dir, table_dir):
        check_plan("champion_lists", awkward, rows_of(spark.read.parquet(str(path))))
