"""Property checks for plans with more than one valid result. Some also return quality metrics."""

import math
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
from pytest import approx

from tests.brute_force import wiki as model
from tests.brute_force.logs import get_search_hour
from tests.brute_force.search import get_relevance_grades


def _fraction_true(flags):
    flags = list(flags)
    return sum(flags) / len(flags) if flags else 1.0


def _is_within_margin(estimate, expected, margin):
    return abs(estimate - expected) <= max(2, margin)


def _build_unit_matrix(wiki):
    """Return the page-to-row index and L2-normalized matrix for pages with a non-zero vector."""
    row_index = {
        doc: i
        for i, doc in enumerate(d for d, w in wiki.weights.items() if any(w.values()))
    }
    col_index = {term: i for i, term in enumerate(wiki.holders)}
    matrix = np.zeros((len(row_index), len(col_index)))
    for doc, row in row_index.items():
        weights = wiki.weights[doc]
        matrix[row, [col_index[term] for term in weights]] = list(weights.values())
        matrix[row] /= math.hypot(*weights.values())
    return row_index, matrix


def _get_valid_labels(wiki, *folds):
    rows = wiki.table("page_topics", distinct=True)
    return [
        r
        for r in rows
        if r.topic is not None and r.doc_id in wiki.pages and r.fold in folds
    ]


def _split_examples(wiki):
    """Return the training and test sets as lists of ``(query, doc_id, grade, cosine)``."""
    labels = wiki.table("relevance_labels")
    test_queries = {
        " ".join(model.words(row.query_text)) for row in labels if row.fold == "test"
    }
    folds = [], []
    for text, grades in get_relevance_grades(wiki).items():
        for doc in wiki.matching(text.split(" ")) & grades.keys():
            if (cosine := wiki.cosine(text.split(" "), doc)) is not None:
                folds[text in test_queries].append((text, doc, grades[doc], cosine))
    return folds


def assign_document_ids(wiki, rows):
    assert len({doc for doc, _, _ in rows if doc >= 0}) == len(rows)
    expected = Counter((page.title, page.body) for page in wiki.pages.values())
    assert Counter(row[1:] for row in rows) == expected


def index_shard_ranges(wiki, rows):
    terms = sorted(wiki.holders)
    n_postings = sum(map(len, wiki.holders.values()))
    assert len(rows) <= 16
    for shard_no, row in enumerate(sorted(rows), start=1):
        shard, terms = terms[: row[3]], terms[row[3] :]
        assert row == (
            shard_no,
            shard[0],
            shard[-1],
            len(shard),
            sum(map(wiki.df, shard)),
        )
        assert row[4] <= 1.1 * n_postings / 16 + max(map(wiki.df, shard))
    assert not terms


def approx_vocabulary_size(wiki, rows):
    records = [row for row in wiki.table("wiki_dump") if row.doc_id in wiki.pages]
    scopes = model.group_by_key(
        (("file", row.dump_file), wiki.pages[row.doc_id]) for row in records
    )
    scopes["all", ""] = list(wiki.pages.values())
    assert sorted(row[:2] for row in rows) == sorted(scopes)
    for *scope, n_pages, n_tokens, estimate in rows:
        terms = [term for page in scopes[tuple(scope)] for term in page.terms]
        assert (n_pages, n_tokens) == (len(scopes[tuple(scope)]), len(terms))
        assert _is_within_margin(estimate, len(set(terms)), 0.05 * len(set(terms)))


def approx_frequent_terms(wiki, rows):
    counts = Counter(term for page in wiki.pages.values() for term in page.terms)
    total = counts.total()
    assert {term for term, n in counts.items() if n >= 0.001 * total} <= {
        row[0] for row in rows
    }
    for term, estimate, total_tokens in rows:
        assert total_tokens == total and counts[term] >= 0.0008 * total
        assert abs(estimate - counts[term]) <= 0.0002 * total


def approx_size_quantiles(wiki, rows):
    measures = {
        "page_tokens": [len(page.tokens) for page in wiki.pages.values()],
        "term_df": [len(docs) for docs in wiki.holders.values()],
        "in_degree": [len(wiki.graph.into[node]) for node in wiki.graph.nodes],
        "out_degree": [len(wiki.graph.out[node]) for node in wiki.graph.nodes],
    }
    keys = [
        (name, p)
        for name in sorted(measures)
        if measures[name]
        for p in (500, 900, 990, 999)
    ]
    assert sorted(row[:2] for row in rows) == keys
    for measure, permille, value, n, max_value in rows:
        values = measures[measure]
        assert value in values and (n, max_value) == (len(values), max(values))
        assert sum(other < value for other in values) <= (permille + 0.5) / 1000 * n + 1
        assert (
            sum(other <= value for other in values) >= (permille - 0.5) / 1000 * n - 1
        )


def stream_search_traffic(wiki, rows):
    searches_by_hour = model.group_by_key(
        (get_search_hour(search), search) for search in wiki.searches
    )
    assert sorted(row[0] for row in rows) == sorted(searches_by_hour)
    for hour, n_searches, n_late, n_blank, estimate in rows:
        searches = searches_by_hour[hour]
        assert n_searches == len(searches)
        assert n_late == sum(
            s.logged_at - s.searched_at > timedelta(minutes=10) for s in searches
        )
        assert n_blank == sum(not model.trim(s.query_text or "") for s in searches)
        n_searchers = len({search.searcher_id for search in searches} - {None})
        assert _is_within_margin(estimate, n_searchers, 0.05 * n_searchers)


def approx_match_counts(wiki, rows):
    assert sorted(row[0] for row in rows) == sorted(wiki.queries)
    within_margin = []
    for query_id, min_doc_freq, estimate in rows:
        query = set(wiki.queries[query_id])
        assert 0 <= estimate <= min_doc_freq == min(map(wiki.df, query), default=0)
        assert len(query) != 1 or estimate == min_doc_freq
        if min_doc_freq and len(query) > 1:
            within_margin.append(
                _is_within_margin(
                    estimate, len(wiki.matching(query)), 0.05 * min_doc_freq
                )
            )
    assert _fraction_true(within_margin) >= 0.95
    return _fraction_true(within_margin)


def approx_top_hits(wiki, rows):
    hits_by_query = model.group_by_key(
        (row[0], row[1:]) for row in sorted(rows, key=lambda row: row[:2])
    )
    for query_id, query in wiki.queries.items():
        docs = {doc for _, doc, _ in hits_by_query[query_id]}
        assert docs <= wiki.matching(query)
        expected_order = [(hit_no, hit[0]) for hit_no, hit in wiki.hits(query, docs)]
        assert [hit[:2] for hit in hits_by_query[query_id]] == expected_order
        top_scores = [hit[1] for _, hit in wiki.hits(query)]
        assert [hit[2] for hit in hits_by_query[query_id]] == approx(
            top_scores, abs=1e-12
        )


def approx_link_reach(wiki, rows):
    estimates = {(title, hops): estimate for title, hops, estimate in rows}
    assert len(rows) == 3 * len(wiki.graph.nodes)
    within_margin = model.group_by_key([])
    for title in wiki.graph.nodes:
        level_sizes = Counter(model.bfs_distances(title, wiki.graph.into, 3).values())
        assert 0 <= estimates[title, 1] <= estimates[title, 2] <= estimates[title, 3]
        for hops in (1, 2, 3):
            expected = sum(level_sizes[level] for level in range(1, hops + 1))
            assert expected or not estimates[title, hops]
            within_margin[hops].append(
                _is_within_margin(estimates[title, hops], expected, 0.2 * expected)
            )
    min_accuracy = min(map(_fraction_true, within_margin.values()), default=1)
    assert min_accuracy >= 0.95
    return min_accuracy


def approx_personal_pagerank(wiki, rows):
    node_index = {title: i for i, title in enumerate(wiki.graph.nodes)}
    system = np.eye(len(node_index))
    for source, target in wiki.graph.edges:
        system[node_index[source], node_index[target]] -= 0.85 / len(
            wiki.graph.out[source]
        )
    expected = np.linalg.inv(system)
    expected /= expected.sum(axis=1, keepdims=True)
    actual = {
        (node_index[source], node_index[target]): rank for source, target, rank in rows
    }
    assert all(
        a != b and rank >= 0.03 and expected[a, b] > 1e-9
        for (a, b), rank in actual.items()
    )
    accuracy = _fraction_true(
        abs(rank - expected[pair]) <= 0.02 for pair, rank in actual.items()
    )
    recall = _fraction_true(
        (a, b) in actual for a, b in np.argwhere(expected >= 0.05) if a != b
    )
    assert len(actual) == len(rows) and accuracy >= 0.95 and recall >= 0.95
    return accuracy, recall


def link_communities(wiki, rows):
    community = {row[0]: row[1] for row in rows}
    assert sorted(row[0] for row in rows) == sorted(wiki.graph.nodes)
    members = model.group_by_key((name, title) for title, name in community.items())
    links = [(community[a], community[b]) for a, b in wiki.graph.edges if a != b]
    degree = Counter(endpoint for link in links for endpoint in link)
    internal_degree = Counter(
        endpoint for link in links if link[0] == link[1] for endpoint in link
    )
    for name, size, internal_ratio in {row[1:] for row in rows}:
        assert (name, size) == (min(members[name]), len(members[name]))
        assert internal_ratio == (
            approx(internal_degree[name] / degree[name]) if degree[name] else None
        )
    return sum(
        internal_degree[name] / degree.total() - (n / degree.total()) ** 2
        for name, n in degree.items()
    )


def similar_pages(wiki, rows):
    row_index, matrix = _build_unit_matrix(wiki)
    cosines = matrix @ matrix.T - np.eye(len(matrix))
    top_cosines = [np.sort(row[row >= 0.3])[-5:] for row in cosines]
    assert len({row[:2] for row in rows}) == len(rows)
    assert all(n <= 5 for n in Counter(row[0] for row in rows).values())
    assert all(
        0.3 <= cosine == approx(cosines[row_index[a], row_index[b]])
        for a, b, cosine in rows
    )
    n_correct = sum(
        cosine >= top_cosines[row_index[doc]][0] - 1e-9 for doc, _, cosine in rows
    )
    assert n_correct >= 0.8 * sum(map(len, top_cosines))
    return n_correct / max(1, sum(map(len, top_cosines)))


def cluster_pages(wiki, rows):
    row_index, matrix = _build_unit_matrix(wiki)

    def compute_centroid_similarities(clusters):
        cluster_sums = (np.eye(8)[clusters].T @ matrix).T
        norms = np.linalg.norm(cluster_sums, axis=0)
        return (matrix @ cluster_sums)[range(len(matrix)), clusters] / norms[clusters]

    assert sorted(row[0] for row in rows) == sorted(row_index)
    rows = sorted(rows, key=lambda row: row_index[row[0]])
    similarities = compute_centroid_similarities([row[1] for row in rows])
    assert [row[2] for row in rows] == approx(list(similarities))
    clusters_by_vector = model.group_by_key(
        (frozenset(wiki.weights[doc].items()), cluster) for doc, cluster, _ in rows
    )
    assert all(len(set(clusters)) == 1 for clusters in clusters_by_vector.values())
    gain = similarities.sum() / (
        compute_centroid_similarities([doc % 8 for doc in row_index]).sum() or 1
    )
    assert len(rows) < 500 or gain >= 1.2
    return gain


def latent_semantic_index(wiki, rows):
    row_index, matrix = _build_unit_matrix(wiki)
    assert sorted(row[0] for row in rows) == sorted(row_index)
    embeddings = np.array(list(map(dict(rows).get, row_index))).reshape(-1, 16)
    energies = (embeddings**2).sum(axis=0)
    assert (np.diff(energies) <= 1e-9).all() and (
        (embeddings**2).sum(axis=1) <= 1 + 1e-9
    ).all()
    # Projecting onto orthonormal components leaves a positive semidefinite residual Gram matrix.
    gram = matrix @ matrix.T
    assert (np.linalg.eigvalsh(gram - embeddings @ embeddings.T) >= -1e-8).all()
    max_energy = np.linalg.eigvalsh(gram)[-16:].sum()
    assert energies.sum() >= 0.9 * max_energy
    return energies.sum() / (max_energy or 1)


def search_latent(wiki, rows):
    """Return the hits' total similarity under the exact SVD, as a fraction of the optimum."""
    row_index, matrix = _build_unit_matrix(wiki)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix @ matrix.T)
    components = (
        matrix.T @ eigenvectors[:, -16:] / np.sqrt(eigenvalues[-16:].clip(1e-12))
    )
    exact_embeddings = matrix @ components
    exact_embeddings /= np.linalg.norm(exact_embeddings, axis=1, keepdims=True).clip(
        1e-12
    )
    col_index = {term: i for i, term in enumerate(wiki.holders)}
    embeddings = {row[2]: np.divide(row[5], np.linalg.norm(row[5])) for row in rows}
    hits_by_query = model.group_by_key((row[0], row[1:]) for row in sorted(rows))
    actual_total = optimal_total = 0
    for query_id, query in wiki.queries.items():
        known_terms = [term for term in query if wiki.idf.get(term)]
        exact_query_vector = sum(
            wiki.idf[term] * components[col_index[term]] for term in known_terms
        )
        assert bool(hits_by_query[query_id]) <= bool(known_terms)
        if np.linalg.norm(exact_query_vector) > 1e-6:
            positions, docs, similarities, (query_vector, *_), _ = zip(
                *hits_by_query[query_id]
            )
            cosines = {
                doc: vector @ query_vector / np.linalg.norm(query_vector)
                for doc, vector in embeddings.items()
            }
            assert positions == tuple(range(1, min(10, len(row_index)) + 1))
            assert similarities == approx([cosines[doc] for doc in docs])
            assert similarities == approx(sorted(cosines.values(), reverse=True)[:10])
            exact_cosines = (
                exact_embeddings
                @ exact_query_vector
                / np.linalg.norm(exact_query_vector)
            )
            actual_total += exact_cosines[[row_index[doc] for doc in docs]].sum()
            optimal_total += np.sort(exact_cosines)[-10:].sum()
    assert len(row_index) < 500 or actual_total >= 0.75 * optimal_total
    return actual_total / (optimal_total or 1)


def classify_page_topics(wiki, rows):
    training = _get_valid_labels(wiki, "train")
    assert sorted(row[0] for row in rows) == sorted(wiki.pages)
    assert {row[1] for row in rows} <= ({label.topic for label in training} or {None})
    predicted = dict(rows)
    accuracy = _fraction_true(
        predicted[label.doc_id] == label.topic
        for label in _get_valid_labels(wiki, "test")
    )
    assert len(training) < 250 or accuracy >= 0.7
    return accuracy


def learn_related_terms(wiki, rows):
    """Return the topic agreement rate over related term pairs where both have a dominant topic."""
    for term, related in model.group_by_key(
        (row[0], row[1:]) for row in sorted(rows)
    ).items():
        positions, neighbours, similarities = zip(*related)
        assert (
            list(positions) == list(range(1, len(set(neighbours)) + 1))
            and len(neighbours) <= 5
        )
        assert term not in neighbours and {term, *neighbours} <= wiki.holders.keys()
        assert all(a >= b for a, b in pairwise([1, *similarities, 0]))
    labels = _get_valid_labels(wiki, "train", "test")
    topics_by_term = model.group_by_key(
        (term, label.topic)
        for label in labels
        for term in wiki.pages[label.doc_id].offsets
    )
    top_topics = {
        term: Counter(topics).most_common(1)[0]
        for term, topics in topics_by_term.items()
    }
    topic = {
        term: name
        for term, (name, n) in top_topics.items()
        if n >= max(5, 0.7 * len(topics_by_term[term]))
    }
    return _fraction_true(
        topic[a] == topic[b] for a, _, b, _ in rows if a in topic and b in topic
    )


def _build_features(wiki, doc, cosine):
    return 1, cosine, math.log10(wiki.n * wiki.rank(doc))


def _fit_least_squares(wiki, examples):
    features = [_build_features(wiki, doc, cosine) for _, doc, _, cosine in examples]
    return np.linalg.lstsq(features, [example[2] for example in examples], 1e-10)[0]


def learn_score_blend(wiki, rows):
    def compute_rmse(examples, coefficients):
        residuals = [
            np.dot(_build_features(wiki, e[1], e[3]), coefficients) - e[2]
            for e in examples
        ]
        return math.sqrt(np.mean(np.square(residuals)))

    training, test = _split_examples(wiki)
    ((n_train, n_test, *coefficients, rmse),) = rows
    assert (n_train, n_test) == (len(training), len(test))
    if training:
        min_rmse = compute_rmse(training, _fit_least_squares(wiki, training))
        assert compute_rmse(training, coefficients) == approx(min_rmse, abs=1e-9)
    else:
        assert coefficients == [None] * 3
    assert rmse == (
        approx(compute_rmse(test, coefficients)) if training and test else None
    )
    return rmse


def search_learned_blend(wiki, rows):
    training, _ = _split_examples(wiki)
    coefficients = _fit_least_squares(wiki, training) if training else None

    def score(query, doc):
        cosine = wiki.cosine(query, doc)
        if cosine is None or coefficients is None:
            return model.blend_scores(cosine, wiki.rank(doc))
        return np.dot(_build_features(wiki, doc, cosine), coefficients)

    hits_by_query = model.group_by_key(
        (row[0], row[2:]) for row in sorted(rows, key=lambda row: row[:2])
    )
    for query_id, query in wiki.queries.items():
        scores = {doc: score(query, doc) for doc in wiki.matching(query)}
        top_scores = [hit[1] for _, hit in model.best(scores.items())]
        assert [scores[doc] for doc, _ in hits_by_query[query_id]] == approx(top_scores)
        assert [actual_score for _, actual_score in hits_by_query[query_id]] == approx(
            top_scores
        )


def learn_to_rank(wiki, rows):
    _, test = _split_examples(wiki)
    assert sorted(row[:3] for row in rows) == sorted(example[:3] for example in test)
    learned_scores = {row[:2]: row[3] for row in rows}
    baseline_scores = {
        (text, doc): model.blend_scores(cosine, wiki.rank(doc))
        for text, doc, _, cosine in test
    }
    assert all(map(math.isfinite, learned_scores.values()))
    examples_by_query = model.group_by_key(
        (e[0], e) for e in sorted(test, key=lambda example: example[2])
    )
    pairs = [
        (worse[:2], better[:2])
        for examples in examples_by_query.values()
        for worse, better in combinations(examples, 2)
        if worse[2] < better[2]
    ]
    learned_accuracy, baseline_accuracy = (
        _fraction_true(
            (np.sign(scores[better] - scores[worse]) + 1) / 2 for worse, better in pairs
        )
        for scores in (learned_scores, baseline_scores)
    )
    assert len(pairs) < 500 or learned_accuracy >= baseline_accuracy + 0.03
    return learned_accuracy, baseline_accuracy
