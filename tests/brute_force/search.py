"""Expected search results and ranking quality metrics for the saved queries."""

import math
from collections import Counter
from functools import cache

from tests.brute_force import wiki as model


def extract_snippets(content, offsets, idf):
    terms_by_idf = sorted(offsets, key=lambda term: (-idf[term], term))
    snippet_offsets = [
        offset for term in terms_by_idf for offset in sorted(offsets[term])
    ]
    return [
        content[max(0, offset - 20) : max(0, min(len(content) - 1, offset + 20))]
        for offset in snippet_offsets[:3]
    ]


def _build_result_page(wiki, query):
    for hit_no, (doc_id, score, cosine) in wiki.hits(query):
        page = wiki.pages[doc_id]
        snippets = extract_snippets(
            page.body, {term: page.offsets[term] for term in query}, wiki.idf
        )
        yield hit_no, doc_id, page.title, score, cosine, wiki.rank(doc_id), snippets


def _for_each_query(answer):
    return lambda wiki: [
        (query_id, *row)
        for query_id, query in wiki.queries.items()
        for row in answer(wiki, query)
    ]


def _rank_top_ten(scores, decimals=12):
    return [(rank, *hit) for rank, hit in model.best(scores.items(), decimals)]


def search_single(wiki):
    return _build_result_page(wiki, ["glopim", "vusul"])


@_for_each_query
def search_batch(wiki, query):
    return [row[:-1] for row in _build_result_page(wiki, query)]


@_for_each_query
def dump_to_hits(wiki, query):
    return [(*row[:4], row[-1]) for row in _build_result_page(wiki, query)]


@_for_each_query
def search_updated_index(wiki, query):
    return [(*row[:4], row[-1]) for row in _build_result_page(wiki.edited, query)]


@_for_each_query
def parse_queries(wiki, query):
    for term, count in Counter(query).items():
        idf = wiki.idf.get(term)
        yield term, count, wiki.df(term), idf, None if idf is None else count * idf


@_for_each_query
def query_outcomes(wiki, query):
    unknown_terms = set(query) - wiki.holders.keys()
    matches = wiki.matching(query)
    reasons = {
        "blank": not query,
        "unknown_term": unknown_terms,
        "no_common_page": not matches,
    }
    yield next(filter(reasons.get, reasons), "found"), len(set(query)), len(
        unknown_terms
    ), len(matches)


@_for_each_query
def match_offsets(wiki, query):
    for doc_id in wiki.matching(query):
        for rank, term in model.first(
            set(query), len(query), lambda term: (wiki.df(term), term)
        ):
            yield doc_id, term, rank, wiki.pages[doc_id].offsets[term]


@_for_each_query
def search_any_terms(wiki, query):
    indexed_terms = [term for term in query if term in wiki.holders]
    counts = Counter(
        doc_id for term in set(indexed_terms) for doc_id in wiki.holders[term]
    )
    cosines = {doc_id: wiki.cosine(indexed_terms, doc_id) or 0.0 for doc_id in counts}
    scores = {
        doc_id: model.blend_scores(cosines[doc_id], wiki.rank(doc_id))
        for doc_id in counts
    }
    return [
        (rank, doc_id, counts[doc_id], cosines[doc_id], score)
        for rank, doc_id, score in _rank_top_ten(scores)
    ]


@_for_each_query
def search_with_exclusions(wiki, query):
    required = [word for word in query if word[0] != "-"]
    excluded = {word[1:] for word in query if word[0] == "-"}
    doc_ids = [
        doc_id
        for doc_id in wiki.matching(required)
        if not excluded & wiki.pages[doc_id].offsets.keys()
    ]
    return [(rank, *hit[:2]) for rank, hit in wiki.hits(required, doc_ids)]


@_for_each_query
def search_phrase(wiki, query):
    for doc_id in wiki.matching(query) if len(query) > 1 else ():
        page = wiki.pages[doc_id]
        start_offsets = [
            offset
            for i, (_, offset) in enumerate(page.tokens)
            if page.terms[i : i + len(query)] == query
        ]
        if start_offsets:
            yield doc_id, len(start_offsets), start_offsets[0]


@_for_each_query
def search_proximity(wiki, query):
    def find_matching_spans(page):
        last_positions = {}
        for position, term in enumerate(page.terms):
            if term in query:
                last_positions[term] = position
                if len(last_positions) == len(set(query)):
                    start = min(last_positions.values())
                    yield position - start + 1, page.tokens[start][1]

    doc_ids = wiki.matching(query) if len(set(query)) > 1 else ()
    shortest_spans = [
        (doc_id, *min(find_matching_spans(wiki.pages[doc_id]))) for doc_id in doc_ids
    ]
    return [
        (rank, *hit)
        for rank, hit in model.first(shortest_spans, 10, lambda hit: (hit[1], hit[0]))
    ]


@_for_each_query
def search_prefix(wiki, query):
    word_weights = []
    for word in set(query):
        is_prefix = len(word) > 1 and word[-1] == "*"
        expanded_terms = (
            [t for t in wiki.holders if t.startswith(word[:-1])]
            if is_prefix
            else [word]
        )
        weights = [
            (doc_id, wiki.weights[doc_id][t])
            for t in expanded_terms
            for doc_id in wiki.holders.get(t, ())
        ]
        word_weights.append(dict(sorted(weights)))
    doc_ids = set.intersection(*map(set, word_weights)) if word_weights else ()
    return _rank_top_ten(
        {doc_id: sum(weights[doc_id] for weights in word_weights) for doc_id in doc_ids}
    )


@_for_each_query
def search_bm25(wiki, query):
    scores = Counter()
    total_tokens = sum(len(page.tokens) for page in wiki.pages.values())
    for term in set(query):
        idf = math.log(1 + (wiki.n - wiki.df(term) + 0.5) / (wiki.df(term) + 0.5))
        for doc_id in wiki.holders.get(term, ()):
            count = len(wiki.pages[doc_id].offsets[term])
            doc_length = len(wiki.pages[doc_id].tokens)
            length_norm = 1.2 * (0.25 + 0.75 * doc_length * wiki.n / total_tokens)
            scores[doc_id] += idf * 2.2 * count / (count + length_norm)
    return _rank_top_ten(scores, 9)


@_for_each_query
def search_full_cosine(wiki, query):
    query_vector = {
        term: count * wiki.idf.get(term, 0) for term, count in Counter(query).items()
    }
    cosines = {
        doc_id: model.cosine(query_vector, wiki.weights[doc_id]) or 0.0
        for doc_id in wiki.matching(query)
    }
    scores = {
        doc_id: model.blend_scores(cosine, wiki.rank(doc_id))
        for doc_id, cosine in cosines.items()
    }
    return [
        (rank, doc_id, cosines[doc_id], score)
        for rank, doc_id, score in _rank_top_ten(scores)
    ]


@cache
def _compute_field_weights(wiki, term):
    weights = {
        doc_id: 3 * model.terms(page.title).count(term)
        + 2 * len(wiki.anchors.get((page.title, term), ()))
        + len(page.offsets.get(term, ()))
        for doc_id, page in wiki.pages.items()
    }
    return {doc_id: weight for doc_id, weight in weights.items() if weight}


@_for_each_query
def search_fields(wiki, query):
    term_weights = [_compute_field_weights(wiki, term) for term in set(query)]
    scores = {
        doc_id: sum(
            math.log10(1 + w[doc_id]) * math.log10(wiki.n / len(w))
            for w in term_weights
        )
        for doc_id in (
            set.intersection(*map(set, term_weights)) if term_weights else ()
        )
    }
    return _rank_top_ten(scores, 9)


@_for_each_query
def search_facets(wiki, query):
    targets = [
        target
        for doc_id in wiki.matching(query)
        for target in set(wiki.pages[doc_id].targets)
    ]
    counts = Counter(target for target in targets if target.startswith("Category:"))
    return [
        (rank, *item)
        for rank, item in model.first(counts.items(), 5, lambda c: (-c[1], c[0]))
    ]


@_for_each_query
def expand_queries(wiki, query):
    hits, weight_sums = wiki.hits(query), Counter()
    for _, (doc_id, *_) in hits:
        weight_sums.update(wiki.weights[doc_id])
    mean_weights = [
        (term, weight_sums[term] / len(hits))
        for term in weight_sums.keys() - query
        if weight_sums[term]
    ]
    return [
        (rank, *item)
        for rank, item in model.first(
            mean_weights, 5, lambda m: (-round(m[1], 12), m[0])
        )
    ]


def stream_query_alerts(wiki):
    for edit in wiki.edits:
        for query_id, query in wiki.queries.items():
            if query and edit.page and set(query) <= edit.page.offsets.keys():
                yield query_id, edit.edit_id, edit.doc_id, edit.page.title, edit.edited_at


def get_relevance_grades(wiki):
    """Return the highest valid relevance grade for each normalized query and page."""
    grades_by_query = {}
    for row in wiki.table("relevance_labels"):
        query = " ".join(model.words(row.query_text))
        if query and row.grade in range(4) and row.doc_id in wiki.pages:
            doc_grades = grades_by_query.setdefault(query, {})
            doc_grades[row.doc_id] = max(row.grade, doc_grades.get(row.doc_id, 0))
    return grades_by_query


def evaluate_ranking(wiki, share=0.7):
    def dcg(grades):
        return sum(
            (2**grade - 1) / math.log2(i + 2) for i, grade in enumerate(grades[:10])
        )

    for query, doc_grades in get_relevance_grades(wiki).items():
        if any(doc_grades.values()):
            hit_grades = [
                doc_grades.get(hit[0], 0)
                for _, hit in wiki.hits(query.split(" "), share=share)
            ]
            relevant_ranks = [
                rank for rank, grade in enumerate(hit_grades, start=1) if grade >= 2
            ]
            ndcg = dcg(hit_grades) / dcg(sorted(doc_grades.values(), reverse=True))
            yield query, ndcg, len(relevant_ranks) / 10, (
                1 / relevant_ranks[0] if relevant_ranks else 0.0
            )


def tune_blend_weight(wiki):
    for permille in (0, 1, 10, 100, 300, 500, 700, 900, 1000):
        ndcgs = [row[1] for row in evaluate_ranking(wiki, permille / 1000)]
        yield permille, len(ndcgs), sum(ndcgs) / len(ndcgs) if ndcgs else None


def explain_scores(wiki):
    labels = wiki.table("relevance_labels")
    for query, doc_id in {
        (tuple(model.words(row.query_text)), row.doc_id) for row in labels
    }:
        page, counts = wiki.pages.get(doc_id), Counter(query)
        cosine = wiki.cosine(query, doc_id) if doc_id in wiki.matching(query) else None
        contributions = dict.fromkeys(counts)
        pagerank = wiki.rank(doc_id) if page else None
        if cosine is not None:
            products = {
                t: n * wiki.idf[t] * wiki.weights[doc_id][t] for t, n in counts.items()
            }
            contributions = {
                t: 0.7 * cosine * x / sum(products.values())
                for t, x in products.items()
            }
        for term, contribution in contributions.items():
            tf = page and (page.tf(term) if term in page.offsets else 0.0)
            score = model.blend_scores(cosine, pagerank)
            yield " ".join(query), doc_id, term, tf, wiki.idf.get(
                term
            ), contribution, pagerank, score
