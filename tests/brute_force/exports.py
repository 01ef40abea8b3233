"""Reference implementations for loading and querying the exports of earlier runs."""

import math
import re
from collections import Counter

from tests.brute_force import wiki as model
from tests.brute_force.search import extract_snippets

_NUMBER_PATTERN = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_LINE_FORMATS = {
    "raw": ("doc", r"\t(?P<text>[^\t]*)"),
    "id-title-map": ("map", r"\t(?P<text>[^\t]*)"),
    "rank": ("pagerank", rf"\t(?P<number>{_NUMBER_PATTERN})"),
    "index": ("invertedindex", rf"\t(?P<number>{_NUMBER_PATTERN})\t(?P<text>[^\t]*)"),
}


def _parse_tables(wiki):
    """Parse export lines into ``{table: {(export_id, key): (text, number)}}``."""
    tables = {name: {} for name, _ in _LINE_FORMATS.values()}
    for row in sorted(wiki.table("export_lines"), key=lambda row: row.line_no):
        name, pattern = _LINE_FORMATS.get(row.folder, (None, ""))
        if name and (match := re.fullmatch(rf"([^\t]+){pattern}", row.line or "")):
            text, number = map(match.groupdict().get, ("text", "number"))
            tables[name][row.export_id, match[1]] = text, number and float(number)
    return tables


def load_serving_tables(wiki):
    for name, rows in _parse_tables(wiki).items():
        yield from ((name, *key, *value) for key, value in rows.items())


def decode_postings(wiki):
    postings = {}
    for (export, term), (text, idf) in _parse_tables(wiki)["invertedindex"].items():
        for encoded_posting in text.split("/"):
            if match := re.fullmatch(
                rf"([^;]*);({_NUMBER_PATTERN});([^;]*)", encoded_posting
            ):
                int_fields = [match[1], *match[3].split(",")]
                if all(re.fullmatch("[0-9]{1,18}", field) for field in int_fields):
                    doc, *offsets = map(int, int_fields)
                    postings[export, term, doc] = idf, float(match[2]), offsets
    return [(*key, *value) for key, value in postings.items()]


def merge_index_exports(wiki):
    ids = {key: new_id for new_id, key in enumerate(sorted(_parse_tables(wiki)["doc"]))}
    valid_postings = [
        row for row in decode_postings(wiki) if (row[0], str(row[2])) in ids
    ]
    doc_freq = Counter(row[1] for row in valid_postings)
    for export, term, doc, _, tf, offsets in valid_postings:
        yield term, ids[export, str(doc)], export, doc, tf, math.log10(
            len(ids) / doc_freq[term]
        ), offsets


def _has_term_at_offset(content, at, term):
    return content[at : at + len(term)].encode().lower() == term.encode().lower()


def audit_index_exports(wiki):
    tables = _parse_tables(wiki)
    postings = decode_postings(wiki)
    for name, problem in (("map", "no_title"), ("pagerank", "no_rank")):
        for export, key in tables["doc"].keys() - tables[name]:
            yield export, problem, "", key
    for export, term, doc, _, _, offsets in postings:
        content, _ = tables["doc"].get((export, str(doc)), (None, None))
        if content is None:
            yield export, "no_document", term, str(doc)
        elif not all(_has_term_at_offset(content, offset, term) for offset in offsets):
            yield export, "wrong_offset", term, str(doc)
    doc_freq = Counter(row[:2] for row in postings)
    n_docs = Counter(export for export, _ in tables["doc"])
    for (export, term), (_, idf) in tables["invertedindex"].items():
        if not doc_freq[export, term]:
            yield export, "no_postings", term, ""
        elif (
            n_docs[export]
            and abs(idf - math.log10(n_docs[export] / doc_freq[export, term])) > 0.05
        ):
            yield export, "wrong_idf", term, ""


def search_serving_tables(wiki):
    tables = _parse_tables(wiki)
    posting_lists = model.group_by_key(
        (row[1], ((row[0], row[2]), row[3:])) for row in decode_postings(wiki)
    )
    for query_id, query in wiki.queries.items():
        postings, scored = {term: dict(posting_lists[term]) for term in query}, []
        for export, doc in (
            set.intersection(*map(set, postings.values())) if query else ()
        ):
            idf, tf, offsets = (
                {t: postings[t][export, doc][i] for t in query} for i in range(3)
            )
            (title, _), (content, _), (_, rank) = (
                tables[name].get((export, str(doc)), (None, 0))
                for name in ("map", "doc", "pagerank")
            )
            query_vector = {term: query.count(term) * idf[term] for term in query}
            cosine = model.cosine(
                query_vector, {term: tf[term] * idf[term] for term in query}
            )
            snippets = (
                None if content is None else extract_snippets(content, offsets, idf)
            )
            scored.append(
                (
                    (export, doc),
                    model.blend_scores(cosine, rank),
                    title,
                    cosine,
                    snippets,
                )
            )
        for hit_no, (doc_key, score, title, cosine, snippets) in model.best(scored):
            yield query_id, hit_no, *doc_key, title, score, cosine, snippets
