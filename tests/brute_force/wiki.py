"""In-memory reference model of the pages, index and link graph for a directory of input tables."""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property
from types import SimpleNamespace
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq


def trim(text):
    return text.strip("".join(map(chr, range(33))))


def collapse_whitespace(text):
    return re.sub(r"[ \t-\r]+", " ", text)


def capitalize_first(text):
    return text[0].upper() + text[1:] if len(text[:1].upper()) == 1 else text


def tokens(text):
    return [
        (match[0].lower(), match.start()) for match in re.finditer("[A-Za-z]+", text)
    ]


def terms(text):
    return [term for term, _ in tokens(text)]


def words(query):
    return [word for word in re.split(r"[ \t-\r]", trim((query or "").lower())) if word]


def parse_link_target(link):
    return capitalize_first(re.split("[#|]", link)[0])


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def first(items, k, key):
    """Return the first ``k`` items in ``key`` order as (rank, item) pairs, ranked from 1."""
    return list(enumerate(sorted(items, key=key)[:k], start=1))


@dataclass
class Page:
    title: str
    body: str
    links: list

    @cached_property
    def tokens(self):
        return tokens(self.body)

    @cached_property
    def terms(self):
        return [term for term, _ in self.tokens]

    @cached_property
    def offsets(self):
        return dict(group_by_key(self.tokens))

    @property
    def targets(self):
        return [target for target, _ in self.links]

    def tf(self, term):
        return len(self.offsets.get(term, ())) / len(self.tokens)


def _get_node_text(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(_get_node_text, node.childNodes))


def parse_page(page_xml):
    """Parse an XML record into a Page, or return None if it is missing or malformed."""
    try:
        document = expatbuilder.parseString(page_xml or "", namespaces=False)
    except ExpatError:
        return None
    elements_by_tag = group_by_key(
        (e.tagName.split(":")[-1], e) for e in document.getElementsByTagName("*")
    )
    title, body = (
        "".join(map(_get_node_text, elements_by_tag[tag])) for tag in ("title", "text")
    )
    raw_links = re.findall(
        r"\[\[([^\]]+)\]\]",
        collapse_whitespace(_get_node_text(document.documentElement)),
    )
    links = [
        (parse_link_target(link), link.split("|", 1)[1] if "|" in link else None)
        for link in raw_links
    ]
    return Page(
        capitalize_first(trim(title)),
        trim(collapse_whitespace(body)),
        [link for link in links if link[0]],
    )


class Graph:
    def __init__(self, nodes, edges):
        self.nodes, self.edges = set(nodes), set(edges)
        self.out = group_by_key(sorted(self.edges))
        self.into = group_by_key(
            (target, source) for source, target in sorted(self.edges)
        )

    def pagerank(self, teleport_probs, initial_ranks=None):
        """Return the final ranks and each iteration's (delta, dangling mass, total, max rank)."""
        ranks, history = initial_ranks or teleport_probs, []
        while self.nodes and (not history or history[-1][0] >= 0.001):
            dangling_mass = sum(
                ranks[node] for node in self.nodes if not self.out[node]
            )
            new_ranks = {
                node: (0.15 + 0.85 * dangling_mass) * teleport_probs[node]
                + 0.85
                * sum(
                    ranks[source] / len(self.out[source]) for source in self.into[node]
                )
                for node in self.nodes
            }
            delta = sum(abs(new_ranks[node] - ranks[node]) for node in self.nodes)
            history.append(
                (
                    delta,
                    float(dangling_mass),
                    sum(new_ranks.values()),
                    max(new_ranks.values()),
                )
            )
            ranks = new_ranks
        return ranks, history


def bfs_distances(start, adjacency, max_depth=math.inf):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node] if distances[node] < max_depth else ():
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


class Collection:
    def __init__(self, pages, earlier_ranks=None):
        self.pages = pages
        self.earlier_ranks = earlier_ranks or {}
        self.n = len(pages)

    @cached_property
    def holders(self):
        doc_ids_by_term = group_by_key(
            (term, doc_id)
            for doc_id, page in self.pages.items()
            for term in page.offsets
        )
        return {term: set(doc_ids) for term, doc_ids in doc_ids_by_term.items()}

    @cached_property
    def idf(self):
        return {
            term: math.log10(self.n / len(doc_ids))
            for term, doc_ids in self.holders.items()
        }

    @cached_property
    def weights(self):
        return {
            doc_id: {term: page.tf(term) * self.idf[term] for term in page.offsets}
            for doc_id, page in self.pages.items()
        }

    @cached_property
    def graph(self):
        titles = {page.title for page in self.pages.values()}
        links = [
            (page.title, target)
            for page in self.pages.values()
            for target in page.targets
        ]
        return Graph(titles, [link for link in links if link[1] in titles])

    @cached_property
    def even(self):
        return {node: 1 / self.n for node in self.graph.nodes}

    @cached_property
    def ranks(self):
        initial_ranks = {
            node: self.earlier_ranks.get(node, prob) for node, prob in self.even.items()
        }
        return self.graph.pagerank(self.even, initial_ranks)[0]

    @cached_property
    def anchors(self):
        """Map (target title, anchor text term) to source titles, one entry per occurrence."""
        return group_by_key(
            ((target, term), page.title)
            for page in self.pages.values()
            for target, label in page.links
            if target in self.graph.nodes and target != page.title
            for term in terms(label or target)
        )

    def df(self, term):
        return len(self.holders.get(term, ()))

    def rank(self, doc_id):
        return self.ranks[self.pages[doc_id].title]

    def matching(self, query):
        posting_lists = sorted(
            (self.holders.get(word, set()) for word in query), key=len
        )
        return set.intersection(*posting_lists) if posting_lists else set()

    def cosine(self, query, doc_id):
        query_vector = {
            term: count * self.idf[term] for term, count in Counter(query).items()
        }
        return cosine(
            query_vector,
            {term: self.weights[doc_id].get(term, 0) for term in query_vector},
        )

    def hits(self, query, doc_ids=None, share=0.7):
        """Return the top ten hits as (hit_no, (doc_id, score, cosine)).

        Ranks ``doc_ids`` if given, otherwise all documents matching the query.
        """
        scored_docs = []
        for doc_id in self.matching(query) if doc_ids is None else doc_ids:
            similarity = self.cosine(query, doc_id)
            scored_docs.append(
                (doc_id, blend_scores(similarity, self.rank(doc_id), share), similarity)
            )
        return best(scored_docs)

    def postings(self):
        for doc_id, page in self.pages.items():
            for term, offsets in page.offsets.items():
                yield term, doc_id, page.tf(term), self.idf[term], offsets


def cosine(left, right):
    norm_product = math.hypot(*left.values()) * math.hypot(*right.values())
    dot = sum(weight * right.get(key, 0) for key, weight in left.items())
    return dot / norm_product if norm_product else None


def blend_scores(similarity, pagerank, share=0.7):
    return None if similarity is None else share * similarity + (1 - share) * pagerank


def best(scored_docs, decimals=12):
    """Return the top ten (doc_id, score, ...) tuples by score as (rank, hit) pairs."""
    return first(
        scored_docs,
        10,
        lambda hit: (-math.inf if hit[1] is None else -round(hit[1], decimals), hit[0]),
    )


class Wiki(Collection):
    def __init__(self, data_dir):
        self.data_dir = data_dir
        parsed_pages = {
            row.doc_id: parse_page(row.page_xml) for row in self.table("wiki_dump")
        }
        super().__init__(
            {doc_id: page for doc_id, page in parsed_pages.items() if page}
        )

    def table(self, name, distinct=False):
        rows = pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        if distinct:
            rows = {tuple(row.values()): row for row in rows}.values()
        return [SimpleNamespace(**row) for row in rows]

    @cached_property
    def queries(self):
        return {
            row.query_id: words(row.query_text) for row in self.table("search_queries")
        }

    @cached_property
    def searches(self):
        return self.table("search_log", distinct=True)

    @cached_property
    def edits(self):
        """The valid edits, oldest first; ``page`` is None for a deletion."""
        edits = self.table("page_edits", distinct=True)
        for edit in edits:
            edit.page = parse_page(edit.page_xml) if edit.edit_kind == "put" else None
        valid_edits = [
            edit for edit in edits if edit.page or edit.edit_kind == "delete"
        ]
        return sorted(valid_edits, key=lambda edit: (edit.edited_at, edit.edit_id))

    @cached_property
    def edited(self):
        """The collection with edits applied and PageRank warm-started from the dump's ranks."""
        pages = self.pages | {edit.doc_id: edit.page for edit in self.edits}
        return Collection(
            {doc_id: page for doc_id, page in pages.items() if page}, self.ranks
        )
