"""Reference implementations for link extraction, ranking and graph analysis."""

import re
from collections import Counter
from fractions import Fraction

from tests.brute_force import wiki as model


def build_link_graph(wiki):
    for title, n_pages in Counter(page.title for page in wiki.pages.values()).items():
        yield title, n_pages, len(wiki.graph.out[title]), wiki.graph.out[title]


def extract_links(wiki):
    for doc, page in wiki.pages.items():
        for link_no, (target, label) in enumerate(page.links, start=1):
            yield doc, link_no, target, label, target in wiki.graph.nodes


def link_and_page_records(wiki):
    for page in wiki.pages.values():
        yield page.title, page.title, "page"
        yield from ((target, page.title, "link") for target in page.targets)


def _find_broken_links(wiki):
    links = [
        (target, page.title) for page in wiki.pages.values() for target in page.targets
    ]
    return [link for link in links if link[0] not in wiki.graph.nodes]


def page_link_profile(wiki):
    n_broken = Counter(source for _, source in set(_find_broken_links(wiki)))
    for node in wiki.graph.nodes:
        outlinks = wiki.graph.out[node]
        inlinks = wiki.graph.into[node]
        yield node, len(outlinks), len(inlinks), n_broken[node], not outlinks, not set(
            inlinks
        ) - {node}


def wanted_pages(wiki):
    def normalize_title(title):
        return model.capitalize_first(
            " ".join(filter(None, title.replace("_", " ").split(" ")))
        )

    title_variants = model.group_by_key(
        (normalize_title(node), node) for node in wiki.graph.nodes if node
    )
    for target, sources in model.group_by_key(_find_broken_links(wiki)).items():
        yield target, len(sources), len(set(sources)), min(
            title_variants[normalize_title(target)], default=None
        )


def anchor_text_index(wiki):
    totals = Counter(
        title for (title, _), sources in wiki.anchors.items() for _ in sources
    )
    for (title, term), sources in wiki.anchors.items():
        yield title, term, len(sources), len(set(sources)), len(sources) / totals[title]


def resolve_redirects(wiki):
    bodies = {
        page.title: page.body for _, page in sorted(wiki.pages.items(), reverse=True)
    }
    pattern = re.compile(r"#redirect ?\[\[([^\]]+)\]\]", re.ASCII | re.IGNORECASE)
    redirects = {
        t: model.parse_link_target(m[1])
        for t, body in bodies.items()
        if (m := pattern.match(body))
    }
    for title, next_title in redirects.items():
        target, hops = next_title, 1
        while target and target in redirects and hops <= len(redirects):
            target, hops = redirects[target], hops + 1
        if hops > len(redirects):
            yield title, next_title, "loop", None, None
        else:
            yield title, next_title, (
                "resolved" if target and target in bodies else "broken"
            ), target, hops


def unlinked_mentions(wiki):
    titles_by_phrase = model.group_by_key(
        (tuple(model.terms(node)), node) for node in wiki.graph.nodes
    )
    lengths = {len(phrase) for phrase in titles_by_phrase} - {0}
    for doc, page in wiki.pages.items():
        offsets_by_title = model.group_by_key(
            (title, page.tokens[start][1])
            for length in lengths
            for start in range(len(page.terms) - length + 1)
            for title in titles_by_phrase.get(
                tuple(page.terms[start : start + length]), ()
            )
        )
        for title, offsets in offsets_by_title.items():
            if title != page.title and (page.title, title) not in wiki.graph.edges:
                yield doc, title, len(offsets), min(offsets)


def link_graph_changes(wiki):
    old, new = wiki.graph, wiki.edited.graph
    for change, graph, other_graph in (("added", new, old), ("removed", old, new)):
        for source, target in graph.edges - other_graph.edges:
            endpoints = {"source": source, "target": target}
            missing = [
                side
                for side, node in endpoints.items()
                if node not in other_graph.nodes
            ]
            yield source, target, change, (*missing, "link")[0]


def stream_backlink_counts(wiki):
    links = [
        (target, doc)
        for doc, page in wiki.edited.pages.items()
        for target in page.targets
    ]
    return [
        (target, len(set(docs)), len(docs))
        for target, docs in model.group_by_key(links).items()
    ]


def rank_pages(wiki):
    return [(doc, page.title, wiki.rank(doc)) for doc, page in wiki.pages.items()]


def pagerank_convergence(wiki):
    history = wiki.graph.pagerank(wiki.even)[1]
    return [(iteration, *metrics) for iteration, metrics in enumerate(history, start=1)]


def rank_contributions(wiki):
    for target in wiki.graph.nodes:
        contribs = [
            (s, wiki.ranks[s] / len(wiki.graph.out[s])) for s in wiki.graph.into[target]
        ]
        top_contribs = model.first(
            contribs, 10, lambda c: (-float(f"{c[1]:.8e}"), c[0])
        )
        for position, contrib in top_contribs:
            yield target, position, *contrib, sum(amount for _, amount in contribs)


def refresh_pagerank(wiki):
    ranks = wiki.edited.ranks
    return [
        (title, wiki.ranks.get(title), ranks.get(title))
        for title in {*wiki.ranks, *ranks}
    ]


def rank_through_redirects(wiki):
    redirects = {
        row[0]: row[3] if row[2] == "resolved" else None
        for row in resolve_redirects(wiki)
    }
    edges = [
        (s, redirects.get(t, t))
        for s, t in wiki.graph.edges
        if s not in redirects and redirects.get(t, t)
    ]
    graph = model.Graph(wiki.graph.nodes - set(redirects), edges)
    ranks = graph.pagerank({node: 1 / len(graph.nodes) for node in graph.nodes})[0]
    redirect_counts = Counter(redirects.values())
    return [(title, redirect_counts[title], rank) for title, rank in ranks.items()]


def topic_pagerank(wiki):
    labels = [row for row in wiki.table("page_topics") if row.topic is not None]
    titles = [
        (row.topic, wiki.pages[row.doc_id].title)
        for row in labels
        if row.doc_id in wiki.pages
    ]
    for topic, seeds in model.group_by_key(set(titles)).items():
        teleport = dict.fromkeys(wiki.graph.nodes, 0.0) | dict.fromkeys(
            seeds, 1 / len(seeds)
        )
        yield from ((topic, *item) for item in wiki.graph.pagerank(teleport)[0].items())


def hubs_and_authorities(wiki):
    def propagate_scores(scores, neighbours):
        sums = {
            node: sum(scores[other] for other in neighbours[node]) for node in scores
        }
        total = sum(sums.values()) or 1
        return {node: value / total for node, value in sums.items()}

    hubs = {node: 1 / len(wiki.graph.nodes) for node in wiki.graph.nodes}
    for _ in range(100):
        authorities = propagate_scores(hubs, wiki.graph.into)
        previous_hubs, hubs = hubs, propagate_scores(authorities, wiki.graph.out)
        if sum(abs(hubs[node] - previous_hubs[node]) for node in hubs) < 0.001:
            break
    return [(node, hubs[node], authorities[node]) for node in hubs]


def _partition_nodes(nodes, find_component):
    seen = set()
    for node in sorted(nodes):
        if node not in seen:
            component = find_component(node)
            seen |= component
            yield node, component


def link_components(wiki):
    adjacency = {
        node: wiki.graph.out[node] + wiki.graph.into[node] for node in wiki.graph.nodes
    }
    for name, component in _partition_nodes(
        adjacency, lambda node: set(model.bfs_distances(node, adjacency))
    ):
        yield from ((title, name, len(component)) for title in component)


def strong_components(wiki):
    def find_strong_component(node):
        return model.bfs_distances(node, wiki.graph.out).keys() & model.bfs_distances(
            node, wiki.graph.into
        )

    for name, component in _partition_nodes(wiki.graph.nodes, find_strong_component):
        targets = {target for title in component for target in wiki.graph.out[title]}
        is_spider_trap = bool(targets) and targets <= component
        yield from (
            (title, name, len(component), is_spider_trap) for title in component
        )


def link_distances(wiki):
    graph = wiki.graph
    centre = min(
        graph.nodes, key=lambda node: (-len(graph.into[node]), node), default=None
    )
    hops_from = model.bfs_distances(centre, graph.out)
    hops_to = model.bfs_distances(centre, graph.into)
    return [(node, hops_from.get(node), hops_to.get(node)) for node in graph.nodes]


def category_rollup(wiki):
    categories = {node for node in wiki.graph.nodes if node.startswith("Category:")}
    members = model.group_by_key((t, s) for s, t in wiki.graph.edges if t in categories)
    for category in categories:
        reachable = set(model.bfs_distances(category, members))
        articles = reachable - categories
        counts = (
            len(set(members[category]) - categories),
            len(articles),
            len(reachable - articles) - 1,
        )
        yield category, *counts, sum((wiki.ranks[article] for article in articles), 0.0)


def cocited_pages(wiki):
    graph = model.Graph(
        wiki.graph.nodes, [(s, t) for s, t in wiki.graph.edges if s != t]
    )
    for title in graph.nodes:
        cocitations = Counter(
            other for source in graph.into[title] for other in graph.out[source]
        )
        candidates = [
            (other, n, Fraction(n, len({*graph.into[title], *graph.into[other]})))
            for other, n in cocitations.items()
            if other != title and n >= 2
        ]
        for position, (other, n, jaccard) in model.first(
            candidates, 5, lambda c: (-c[2], c[0])
        ):
            yield title, position, other, n, float(jaccard)


def link_triangles(wiki):
    outlinks = wiki.graph.out
    inlinks = wiki.graph.into
    adjacency = {
        title: {*outlinks[title], *inlinks[title]} - {title}
        for title in wiki.graph.nodes
    }
    for title, neighbours in adjacency.items():
        degree = len(neighbours)
        n_closed = sum(len(neighbours & adjacency[other]) for other in neighbours)
        n_mutual = len(neighbours.intersection(outlinks[title], inlinks[title]))
        yield title, degree, n_mutual, n_closed // 2, n_closed / (
            degree * (degree - 1) or 1
        )
