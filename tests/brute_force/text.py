"""Expected documents, indexes and term statistics."""

import math
import re
from collections import Counter
from itertools import groupby, pairwise

from tests.brute_force import wiki as model


def preprocess_pages(wiki):
    return [(doc_id, page.title, page.body) for doc_id, page in wiki.pages.items()]


def validate_dump(wiki):
    first_id_by_xml, first_id_by_title = {}, {}
    for row in sorted(wiki.table("wiki_dump"), key=lambda row: row.doc_id):
        page, first_id = wiki.pages.get(row.doc_id), None
        if not model.trim(row.page_xml or ""):
            status = "missing"
        elif not page:
            status = "malformed"
        elif not page.title:
            status = "untitled"
        else:
            first_id = first_id_by_title.setdefault(page.title, row.doc_id)
            if first_id_by_xml.setdefault(row.page_xml, row.doc_id) != row.doc_id:
                status = "repeated_record"
            elif first_id != row.doc_id:
                status = "repeated_title"
            else:
                status = "ok" if page.tokens else "no_terms"
        yield row.doc_id, row.dump_file, status, first_id


def lookup_documents(wiki):
    for doc_id in {visit.doc_id for visit in wiki.table("result_visits")}:
        page = wiki.pages.get(doc_id)
        yield (
            (doc_id, True, page.title, page.body)
            if page
            else (doc_id, False, None, None)
        )


def index_dump(wiki):
    for doc_id, page in wiki.pages.items():
        counts = len(page.body), len(page.tokens), len(page.offsets)
        sums = sum(offset for _, offset in page.tokens), sum(
            wiki.weights[doc_id].values(), 0.0
        )
        yield doc_id, page.title, *counts, *sums, wiki.rank(doc_id)


def token_offsets(wiki):
    for row in wiki.table("documents"):
        tokens = model.tokens(model.trim(model.collapse_whitespace(row.text or "")))
        for position, (term, offset) in enumerate(tokens):
            yield row.doc_id, position, term, offset, len(tokens)


def build_inverted_index(wiki):
    text = "".join(
        row.line + "\n" for row in wiki.table("doc_lines") if row.line is not None
    )
    lines = re.split("\r\n|\r|\n", text)[:-1]
    token_records = []
    for line in lines:
        if fields := re.fullmatch(r"([0-9]{1,18})\t([^\t]+)\t*", line):
            tokens = model.tokens(fields[2])
            token_records += [
                ((term, int(fields[1])), (offset, 1 / len(tokens)))
                for term, offset in tokens
            ]
    postings = model.group_by_key(token_records)
    doc_freq = Counter(term for term, _ in postings)
    for (term, doc_id), occurrences in postings.items():
        offsets, tf_increments = zip(*occurrences)
        yield term, doc_id, sum(tf_increments), math.log10(
            len(lines) / doc_freq[term]
        ), sorted(offsets)


def term_statistics(wiki):
    for term, doc_ids in wiki.holders.items():
        pages = [wiki.pages[doc_id] for doc_id in doc_ids]
        occurrences = sum(len(page.offsets[term]) for page in pages)
        yield term, len(doc_ids), occurrences, wiki.n, wiki.idf[term], max(
            p.tf(term) for p in pages
        )


def tfidf_vectors(wiki):
    for doc_id, weights in wiki.weights.items():
        norm = math.hypot(*weights.values())
        for term, weight in weights.items():
            yield doc_id, term, wiki.pages[doc_id].tf(term), weight, (
                weight / norm if norm else None
            )


def page_keywords(wiki):
    for doc_id, weights in wiki.weights.items():
        nonzero_weights = [item for item in weights.items() if item[1]]
        for rank, item in model.first(
            nonzero_weights, 10, lambda item: (-round(item[1], 12), item[0])
        ):
            yield doc_id, rank, *item


def champion_lists(wiki):
    for term, doc_ids in wiki.holders.items():
        postings = sorted((-wiki.pages[doc_id].tf(term), doc_id) for doc_id in doc_ids)
        max_pruned_tf = max((-neg_tf for neg_tf, _ in postings[50:]), default=None)
        for rank, (neg_tf, doc_id) in enumerate(postings[:50], start=1):
            yield term, rank, doc_id, -neg_tf, len(doc_ids), max_pruned_tf


def term_collocations(wiki):
    bigrams = [
        (pair, doc_id)
        for doc_id, page in wiki.pages.items()
        for pair in pairwise(page.terms)
    ]
    left_counts, right_counts = (
        Counter(pair[side] for pair, _ in bigrams) for side in (0, 1)
    )
    for (left, right), doc_ids in model.group_by_key(bigrams).items():
        if len(doc_ids) >= 5:
            pmi = math.log10(
                len(doc_ids) * len(bigrams) / (left_counts[left] * right_counts[right])
            )
            yield left, right, len(doc_ids), len(set(doc_ids)), pmi


def merge_page_edits(wiki):
    latest_edit_ids = {edit.doc_id: edit.edit_id for edit in wiki.edits}
    return [
        (*row, latest_edit_ids.get(row[0])) for row in preprocess_pages(wiki.edited)
    ]


def update_inverted_index(wiki):
    return wiki.edited.postings()


def stream_index_pages(wiki):
    return wiki.postings()


def stream_page_edits(wiki):
    for doc_id, edits in model.group_by_key(
        (edit.doc_id, edit) for edit in wiki.edits
    ).items():
        latest = edits[-1]
        content = (
            (False, latest.page.title, latest.page.body)
            if latest.page
            else (True, None, None)
        )
        yield doc_id, latest.edit_id, latest.edited_at, *content, len(edits)


def _encode_varint_hex(number):
    return (
        f"{number:02x}"
        if number < 128
        else f"{number % 128 + 128:x}{_encode_varint_hex(number // 128)}"
    )


def compress_index(wiki):
    for term, doc_ids in wiki.holders.items():
        for start in range(0, len(doc_ids), 128):
            block, values = sorted(doc_ids)[start : start + 128], []
            for prev_doc_id, doc_id in pairwise([block[0], *block]):
                offsets = wiki.pages[doc_id].offsets[term]
                gaps = [
                    current - previous for previous, current in pairwise([0, *offsets])
                ]
                values += [doc_id - prev_doc_id, len(offsets), *gaps]
            max_tf = max(wiki.pages[doc_id].tf(term) for doc_id in block)
            encoded = "".join(map(_encode_varint_hex, values))
            yield term, start // 128 + 1, block[0], block[-1], len(
                block
            ), max_tf, encoded


def index_page_history(wiki):
    versions = [(doc_id, (None, page)) for doc_id, page in wiki.pages.items()]
    versions += [(edit.doc_id, (edit.edited_at, edit.page)) for edit in wiki.edits]
    for doc_id, history in model.group_by_key(versions).items():
        counts = {time: Counter(page.terms if page else ()) for time, page in history}
        for term in set().union(*counts.values()):
            runs = [
                (n, next(times))
                for n, times in groupby(counts, lambda t: counts[t][term])
            ]
            periods = [
                (n, start, end)
                for (n, start), (_, end) in pairwise([*runs, (0, None)])
                if n
            ]
            yield from (
                (term, doc_id, period_no, *period)
                for period_no, period in enumerate(periods, start=1)
            )
