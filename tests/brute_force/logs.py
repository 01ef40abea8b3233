"""Expected results for the search log and result visit pipelines."""

import re
import string
from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import pairwise

from tests.brute_force import wiki as model


def _normalize_query(search):
    return " ".join(model.words(search.query_text))


def _count_searches_by_query(wiki):
    return Counter(filter(None, map(_normalize_query, wiki.searches)))


def get_search_hour(search):
    return search.searched_at.replace(minute=0, second=0, microsecond=0)


def build_result_cache(wiki):
    for text, n_searches in _count_searches_by_query(wiki).items():
        query = text.split(" ")
        yield text, n_searches, len(wiki.matching(query)), [
            hit[0] for _, hit in wiki.hits(query)
        ]


def stream_search(wiki):
    get_hits = cache(wiki.hits)
    for search in wiki.searches:
        for rank, (doc_id, score, _) in get_hits(tuple(model.words(search.query_text))):
            yield search.search_id, rank, doc_id, score


def query_completions(wiki):
    candidates = [
        item
        for item in _count_searches_by_query(wiki).items()
        if wiki.matching(item[0].split(" "))
    ]
    prefix_pairs = {
        (item[0][:length], item) for item in candidates for length in range(1, 13)
    }
    for prefix, completions in model.group_by_key(prefix_pairs).items():
        for rank, item in model.first(completions, 5, lambda item: (-item[1], item[0])):
            yield prefix, rank, *item


def suggest_spelling(wiki):
    counts = Counter(
        word for s in wiki.searches for word in set(model.words(s.query_text))
    )
    for word, n_searches in counts.items():
        if re.fullmatch("[a-z]+", word) and word not in wiki.holders:
            candidates = set()
            for split_at in range(len(word) + 1):
                head, tail = word[:split_at], word[split_at:]
                candidates |= {head + tail[1:], head + tail[1::-1] + tail[2:]}
                for letter in string.ascii_lowercase:
                    candidates |= {head + letter + tail, head + letter + tail[1:]}
            correction = min(
                candidates & wiki.holders.keys(),
                key=lambda t: (-wiki.df(t), t),
                default=None,
            )
            yield word, n_searches, correction, wiki.df(correction) or None


def query_visit_rates(wiki):
    visits_by_search = model.group_by_key(
        (v.search_id, v) for v in wiki.table("result_visits", distinct=True)
    )
    by_query = model.group_by_key(
        (_normalize_query(search), visits_by_search[search.search_id])
        for search in wiki.searches
        if _normalize_query(search)
    )
    for query, searches in by_query.items():
        reciprocal_ranks = [
            max((1 / v.hit_no for v in visits if (v.hit_no or 0) > 0), default=0)
            for visits in searches
        ]
        dwell_times = [
            v.dwell_seconds
            for visits in searches
            for v in visits
            if v.dwell_seconds is not None
        ]
        rates = sum(map(bool, searches)) / len(searches), sum(reciprocal_ranks) / len(
            searches
        )
        mean_dwell = sum(dwell_times) / len(dwell_times) if dwell_times else None
        yield query, len(searches), sum(map(len, searches)), *rates, mean_dwell


def stream_trending_terms(wiki):
    counts = Counter(
        (get_search_hour(s), word)
        for s in wiki.searches
        for word in set(model.words(s.query_text))
    )
    rows = [
        (hour, (term, n, n - counts[hour - timedelta(hours=1), term]))
        for (hour, term), n in counts.items()
    ]
    for hour, terms in model.group_by_key(rows).items():
        for rank, row in model.first(terms, 10, lambda row: (-row[2], row[0])):
            yield hour, rank, *row


def stream_search_sessions(wiki):
    sorted_searches = sorted(
        wiki.searches, key=lambda search: (search.searched_at, search.search_id)
    )
    keyed_searches = [
        (search.searcher_id, search)
        for search in sorted_searches
        if search.searcher_id is not None
    ]
    for searcher_id, searches in model.group_by_key(keyed_searches).items():
        sessions = [searches[:1]]
        for previous, search in pairwise(searches):
            if search.searched_at - previous.searched_at > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(search)
        for session in sessions:
            n_reformulations = sum(
                _normalize_query(a) != _normalize_query(b) for a, b in pairwise(session)
            )
            yield searcher_id, session[0].searched_at, session[-1].searched_at, len(
                session
            ), n_reformulations


def stream_visit_attribution(wiki):
    searches_by_id = {search.search_id: search for search in wiki.searches}
    for visit in wiki.table("result_visits", distinct=True):
        if search := searches_by_id.get(visit.search_id):
            delay = visit.visited_at - search.searched_at
            if timedelta(0) <= delay <= timedelta(minutes=10):
                delay_ms = delay // timedelta(milliseconds=1)
                yield visit.visit_id, visit.search_id, visit.doc_id, search.query_text, delay_ms


def related_searches(wiki):
    valid_searches = [
        s for s in wiki.searches if s.searcher_id is not None and _normalize_query(s)
    ]
    valid_searches.sort(
        key=lambda search: (search.searcher_id, search.searched_at, search.search_id)
    )
    transitions = model.group_by_key(
        ((_normalize_query(a), _normalize_query(b)), a.searcher_id)
        for a, b in pairwise(valid_searches)
        if a.searcher_id == b.searcher_id
        and b.searched_at - a.searched_at <= timedelta(minutes=30)
    )
    suggestions = model.group_by_key(
        (query, (next_query, len(set(searcher_ids)), len(searcher_ids)))
        for (query, next_query), searcher_ids in transitions.items()
        if query != next_query and wiki.matching(next_query.split(" "))
    )
    for query, items in suggestions.items():
        for rank, item in model.first(items, 5, lambda item: (-item[1], item[0])):
            yield query, rank, *item
