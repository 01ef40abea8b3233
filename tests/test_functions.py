"""Tests for column expressions and the tokenizer. Malformed and malicious records are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pagetrawl.functions import links, text
from pagetrawl.functions.tokenizer import find_tokens, build_posting_lists
from pagetrawl.operators.pages import parse_records
from tests.brute_force.wiki import group_by_key


def _parse_single_record(spark, record):
    return parse_records(spark.range(1).select(lit(record).alias("page_xml"))).first()


def test_xml_markup_is_stripped_from_text(spark):
    page = _parse_single_record(
        spark, "<p><title> t</title><text>1<br/>2 <![CDATA[ <c>]]> &amp;lt;</text></p>"
    )
    assert (page.title, page.body, page.reason) == ("T", "12 <c> &lt;", None)


def test_external_entities_are_not_fetched(spark, tmp_path):
    private_file = tmp_path / "private.txt"
    private_file.write_text("private")
    record = f'<!DOCTYPE p [<!ENTITY e SYSTEM "{private_file.as_uri()}">]><p><text>a&e;b</text></p>'
    assert _parse_single_record(spark, record).body == "ab"


def test_entity_bomb_is_quarantined(spark):
    entities = "".join(f'<!ENTITY e{i + 1} "&e{i};&e{i};">' for i in range(40))
    record = f'<!DOCTYPE p [<!ENTITY e0 "boom">{entities}]><p><text>&e40;</text></p>'
    assert _parse_single_record(spark, record).reason == "malformed"


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAZ@[`{ 7é😀\n") | st.text(), min_size=1))
def test_postings_match_regex_tokenization(texts):
    tokens = find_tokens(pa.array([f"{body} " for body in texts]))
    posting_lists = build_posting_lists(tokens.term_no, tokens.row)
    first_token_indices = posting_lists.first_tokens()
    keys = zip(
        tokens.term(first_token_indices).to_pylist(), tokens.row[first_token_indices]
    )
    expected = group_by_key(
        ((match[0].lower(), row), match.start())
        for row, body in enumerate(texts)
        for match in re.finditer("[A-Za-z]+", body)
    )
    actual = zip(keys, posting_lists.per_posting(tokens.offset).to_pylist())
    assert sorted(actual) == sorted(expected.items())
