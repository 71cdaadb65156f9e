"""Layout alignment by simple tree matching, and wrapper induction to select content nodes."""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import xxhash

from salesloom.llm.dom import HEADING_TAGS, PROSE_TAGS

# Split sibling lists that need a larger DP table. This saves memory and keeps the match optimal.
_MAX_TABLE_CELLS = 4096

# Shares of recurring text and link text above which a slot is template or navigation, respectively.
TEMPLATE_SHARE = 0.9
_LINK_SHARE = 0.7

# If less of the content region varies, pages are near-duplicates and no template can be inferred.
MIN_VARYING_SHARE = 0.15

# Text averaging fewer unique characters per page than this is treated as a label, not prose.
_MIN_PROSE_CHARS = 60

# Score multiplier for a container that includes the headline.
_HEADLINE_BONUS = 5


class Slot(NamedTuple):
    """Text statistics for one position in a host's layout, in characters per page containing it.

    `fresh` measures unique non-link text. It counts each distinct block once, so it drops as blocks
    recur. `constants` holds the hashes of blocks found in this slot on nearly all the host's pages.
    """

    pages: int
    page_share: float
    chars: float
    linked: float
    recurring: float
    constant: float
    fresh: float
    constants: list[int]
    holds_records: bool


_EMPTY_SLOT = Slot(0, 0, 0, 0, 0, 0, 0, [], False)


class Wrapper(NamedTuple):
    """A layout's content region and the template candidates within it. Flags are in preorder.

    Only blocks in `suspect` nodes or listed in `constants` can be template text. `mostly_copies` is
    true when little of the region varies between pages.
    """

    region: list[bool]
    suspect: list[bool]
    heading: list[bool]
    constants: list[int]
    mostly_copies: bool


@dataclass(eq=False)
class Node:
    """A layout tree node. `form` is a structural hash shared by identical subtrees."""

    label: str
    is_furniture: bool
    is_record: bool
    children: list["Node"]
    form: int = 0
    size: int = 1
    slot: Slot = _EMPTY_SLOT
    weight: float = 0.0
    has_headline: bool = False

    @classmethod
    def parse(cls, layout: str) -> "Node":
        """Parse a JSON-encoded `dom.Layout` and return the root node."""
        nodes, path = [], []
        for label, is_boilerplate, is_record, depth in json.loads(layout):
            nodes.append(cls(label, is_boilerplate, is_record, []))
            if depth:
                path[depth - 1].children.append(nodes[-1])
            path[depth:] = nodes[-1:]
        for node in reversed(nodes):
            node.form = _stable_hash(
                node.label, *(child.form for child in node.children)
            )
            node.size += sum(child.size for child in node.children)
        return nodes[0]

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in preorder."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)


def align_layout(layout: Node, reference: Node, site: int) -> list[int]:
    """Return the slot ID of each layout node, in preorder.

    A matched node takes the slot of its counterpart in the host's reference layout. An unmatched
    node derives one from its label and its parent's slot, so equivalent insertions also align.
    Sibling paragraphs are treated as a repeated field and share a slot regardless of position.
    """
    matcher = TreeMatcher()
    slot_ids = []
    stack = [(layout, reference, site)]
    while stack:
        node, ref_node, slot_id = stack.pop()
        slot_ids.append(slot_id)
        pairs = matcher.match(node, ref_node)[1] if ref_node else {}
        for index, child in reversed(list(enumerate(node.children))):
            ref_child = ref_node.children[pairs[index]] if index in pairs else None
            position = None if child.tag in PROSE_TAGS else pairs.get(index)
            stack.append(
                (child, ref_child, _stable_hash(slot_id, child.label, position))
            )
    return slot_ids


class TreeMatcher:
    """Simple tree matching (Yang, 1991): the maximum top-down, ordered mapping of equal labels."""

    def __init__(self):
        self._known: dict[tuple[int, int], tuple[int, dict[int, int]]] = {}

    def match(self, source: Node, target: Node) -> tuple[int, dict[int, int]]:
        """Return the matched node count and a mapping of `source` to `target` child indices."""
        if source.label != target.label:
            return 0, {}
        stack = [(source, target, False)]
        while stack:
            left, right, children_visited = stack.pop()
            cache_key = left.form, right.form
            if cache_key in self._known:
                continue
            if left.form == right.form:
                self._known[cache_key] = left.size, {
                    i: i for i in range(len(left.children))
                }
            elif children_visited:
                self._known[cache_key] = self._match_children(
                    left.children, right.children
                )
            else:
                stack.append((left, right, True))
                candidates = _index_siblings(right.children)
                for row in {child.form: child for child in left.children}.values():
                    for indices in candidates[row.label].values():
                        stack.append((row, right.children[indices[0]], False))
        return self._known[source.form, target.form]

    def _match_children(
        self, rows: list[Node], columns: list[Node]
    ) -> tuple[int, dict[int, int]]:
        """Align siblings. The common prefix and suffix are optimal, so search only the rest."""
        prefix_len = _common_prefix_length(rows, columns)
        suffix_len = _common_prefix_length(
            rows[prefix_len:][::-1], columns[prefix_len:][::-1]
        )
        row_end = len(rows) - suffix_len
        column_end = len(columns) - suffix_len
        pairs = {i: i for i in range(prefix_len)}
        for i, j in self._best_pairs(
            rows[prefix_len:row_end], columns[prefix_len:column_end]
        ):
            pairs[prefix_len + i] = prefix_len + j
        pairs |= {row_end + i: column_end + i for i in range(suffix_len)}
        return 1 + sum(self._gain(rows[i], columns[j]) for i, j in pairs.items()), pairs

    def _gain(self, row: Node, column: Node) -> int:
        return self._known[row.form, column.form][0] if row.label == column.label else 0

    def _best_pairs(
        self, rows: list[Node], columns: list[Node]
    ) -> Iterator[tuple[int, int]]:
        """Yield optimal index pairs, splitting long lists at the middle row (Hirschberg, 1975)."""
        if len(rows) < 2 or len(rows) * len(columns) <= _MAX_TABLE_CELLS:
            yield from self._table_pairs(rows, columns)
            return
        middle = len(rows) // 2
        forward_scores = self._prefix_sizes(rows[:middle], columns)
        backward_scores = self._prefix_sizes(rows[middle:][::-1], columns[::-1])[::-1]
        split = int(np.argmax(forward_scores + backward_scores))
        yield from self._best_pairs(rows[:middle], columns[:split])
        for i, j in self._best_pairs(rows[middle:], columns[split:]):
            yield middle + i, split + j

    def _prefix_sizes(self, rows: list[Node], columns: list[Node]) -> np.ndarray:
        """Return the best match size between all of `rows` and each prefix of `columns`."""
        candidates = {
            label: [np.array(indices) for indices in indices_by_hash.values()]
            for label, indices_by_hash in _index_siblings(columns).items()
        }
        scores = np.zeros(len(columns) + 1, np.int64)
        for row in rows:
            match_scores = scores[:-1].copy()
            for indices in candidates.get(row.label, ()):
                match_scores[indices] += self._gain(row, columns[indices[0]])
            scores[1:] = np.maximum.accumulate(np.maximum(scores[1:], match_scores))
        return scores

    def _table_pairs(
        self, rows: list[Node], columns: list[Node]
    ) -> Iterator[tuple[int, int]]:
        gains = [[self._gain(row, column) for column in columns] for row in rows]
        dp = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
        for i in reversed(range(len(rows))):
            for j in reversed(range(len(columns))):
                dp[i][j] = max(
                    dp[i + 1][j], dp[i][j + 1], dp[i + 1][j + 1] + gains[i][j]
                )
        i = j = 0
        while dp[i][j]:
            if gains[i][j] and dp[i][j] == dp[i + 1][j + 1] + gains[i][j]:
                yield i, j
                i, j = i + 1, j + 1
            elif dp[i][j] == dp[i + 1][j]:
                i += 1
            else:
                j += 1


def _common_prefix_length(rows: list[Node], columns: list[Node]) -> int:
    mismatches = (
        i
        for i, (row, column) in enumerate(zip(rows, columns))
        if row.form != column.form
    )
    return next(mismatches, min(len(rows), len(columns)))


def _index_siblings(siblings: list[Node]) -> dict[str, dict[int, list[int]]]:
    """Group sibling indices by label and structural hash."""
    indices = defaultdict(dict)
    for index, node in enumerate(siblings):
        indices[node.label].setdefault(node.form, []).append(index)
    return indices


def induce_wrapper(
    layout: Node, slot_ids: Sequence[int], slots: dict[int, Slot]
) -> Wrapper:
    """Induce a layout's wrapper from its nodes' slot IDs and the per-slot statistics."""
    nodes = list(layout.walk())
    nodes_per_slot = Counter(slot_ids)
    for node, slot_id in zip(nodes, slot_ids):
        node.slot = slots.get(slot_id, _EMPTY_SLOT)
        node.weight = (
            0 if node.tag in HEADING_TAGS else node.slot.fresh / nodes_per_slot[slot_id]
        )
    _prune_boilerplate(layout)
    _prune_records(layout)
    _propagate_weights(layout)
    region = _find_content_region(layout)
    content = {node for node in region if not _is_template(node)}
    varying_chars = sum(node.slot.chars - node.slot.recurring for node in content)
    # When fixed text shares a slot with the article, it takes many pages to tell it from a quote.
    constants = {
        digest
        for node in content
        if node.slot.pages > 3
        for digest in node.slot.constants
    }
    return Wrapper(
        region=[node in region for node in nodes],
        suspect=[node not in content for node in nodes],
        heading=[node.tag in HEADING_TAGS for node in nodes],
        constants=sorted(constants),
        mostly_copies=varying_chars
        < MIN_VARYING_SHARE * sum(node.slot.chars for node in region),
    )


def _is_template(node: Node) -> bool:
    """Check for a common slot of recurring text. Headings often recur, so they must be constant."""
    slot = node.slot
    if slot.page_share < 0.3 or (node.tag == "h1" and slot.pages <= 3):
        return False
    recurring_chars = slot.constant if node.tag in HEADING_TAGS else slot.recurring
    return recurring_chars > TEMPLATE_SHARE * slot.chars


def _sum_subtrees(root: Node, value_fn: Callable[[Node], float]) -> dict[Node, float]:
    """Map each node to the sum of `value_fn` over its subtree."""
    totals = {}
    for node in reversed(list(root.walk())):
        totals[node] = value_fn(node) + sum(map(totals.get, node.children))
    return totals


def _prune_boilerplate(root: Node) -> None:
    """Remove subtrees marked as boilerplate, unless they clearly wrap the article.

    Headlines inside a removed subtree are retained if they vary between pages.
    """
    weights = _sum_subtrees(root, lambda node: node.weight)
    main_counts = _sum_subtrees(root, lambda node: node.tag == "main")
    h1_counts = _sum_subtrees(root, lambda node: node.tag == "h1")
    heading_counts = _sum_subtrees(root, lambda node: node.tag in HEADING_TAGS)

    def wraps_article(node: Node) -> bool:
        has_most_text = 2 * weights[node] > weights[root]
        has_title = h1_counts[node] > 0 and node.tag in ("article", "div", "section")
        return main_counts[node] > 0 or (
            has_most_text
            and (has_title or (node.tag == "form" and heading_counts[node] > 0))
        )

    def get_retained_nodes(subtree: Node) -> list[Node]:
        if not subtree.is_furniture or wraps_article(subtree):
            return [subtree]
        headlines = (
            node for node in subtree.walk() if node.tag == "h1" and node.slot.pages > 1
        )
        return [node for node in headlines if 2 * node.slot.recurring < node.slot.chars]

    for node in root.walk():
        node.children = [
            retained
            for child in node.children
            for retained in get_retained_nodes(child)
        ]


def _prune_records(root: Node) -> None:
    """Remove author-attributed records, such as comments, that follow unique prose.

    Their container is also removed unless it has enough other unique text.
    """
    nodes = list(root.walk())
    after_prose, seen_prose = set(), False
    for node in nodes:
        if seen_prose:
            after_prose.add(node)
        seen_prose = seen_prose or (
            node.weight > _MIN_PROSE_CHARS and not _is_template(node)
        )
    record_counts = _sum_subtrees(root, lambda node: node.slot.holds_records)
    weights = {}

    def should_keep(node: Node) -> bool:
        if node not in after_prose or not record_counts[node]:
            return True
        return not node.slot.holds_records and weights[node] > _MIN_PROSE_CHARS

    for node in reversed(nodes):
        node.children = list(filter(should_keep, node.children))
        weights[node] = node.weight + sum(map(weights.get, node.children))


def _propagate_weights(root: Node) -> None:
    for node in reversed(list(root.walk())):
        node.has_headline = node.tag == "h1" and not _is_template(node)
        for child in node.children:
            node.weight += child.weight
            node.has_headline |= child.has_headline


def _content_score(node: Node) -> float:
    return (node.weight + 1) * (_HEADLINE_BONUS if node.has_headline else 1)


def _find_content_region(root: Node) -> set[Node]:
    """Return the region with the most unique text, including the preceding headline."""
    main = max(
        (node for node in root.walk() if node.tag == "main"),
        key=_content_score,
        default=root,
    )
    articles = [node for node in main.walk() if node.tag == "article"]
    article = max(articles, key=_content_score, default=None)
    if article and (
        article.has_headline or _HEADLINE_BONUS * article.weight >= main.weight
    ):
        region = set(article.walk())
    else:
        region = {
            node
            for node in _descend_to_content(main)
            if node.tag in HEADING_TAGS
            or node.slot.linked <= _LINK_SHARE * node.slot.chars
        }
    headline = None
    for node in root.walk():
        if node in region and node.slot.chars:
            break
        headline = node if node.tag == "h1" and node.has_headline else headline
    if headline and not any(node.tag == "h1" for node in region):
        region.update(headline.walk())
    return region


def _descend_to_content(node: Node) -> Iterator[Node]:
    """Descend into the highest-scoring container, yielding its content and sibling prose."""
    stack = [node]
    while stack:
        node = stack.pop()
        containers = [child for child in node.children if child.tag not in PROSE_TAGS]
        best = max(containers, key=_content_score, default=None)
        selected = [child for child in containers if child.label == best.label]
        if best and best.label in ("div", "td", "tr"):
            selected = (
                [best]
                if node.tag == "body" or 3 * best.weight > 2 * node.weight
                else selected
            )
        if sum(child.weight for child in selected) <= node.weight - sum(
            child.weight for child in containers
        ):
            yield from node.walk()
            return
        if node.tag != "body":
            yield node
            selected = selected + [
                child for child in node.children if child.tag in PROSE_TAGS
            ]
        has_unique_label = sum(child.label == best.label for child in selected) == 1
        for child in selected:
            if child is best and has_unique_label:
                stack.append(child)
            else:
                yield from child.walk()


def _stable_hash(*parts: object) -> int:
    return xxhash.xxh3_64_intdigest(repr(parts).encode()) >> 1
