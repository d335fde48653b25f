"""A generalised suffix automaton that accepts every contiguous word sequence in a set of items.

Based on Blumer et al., "Complete inverted files for efficient text retrieval and analysis" (1987).
It is stored as a few flat arrays, about 50 bytes per item word, so it is cheap to broadcast.
"""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

Automaton = dict[str, array]

_ROOT, _NONE = 0, -1


def build_automaton(items: Sequence[Sequence[int]], window_size: int) -> Automaton:
    """Build a suffix automaton over the items and index the states where their windows end.

    A window is ``window_size`` consecutive symbols of an item, or the entire item if it is shorter.
    """
    edges, link, length = _build_states(items)

    items_by_state = defaultdict(list)
    for item_index, item in enumerate(items):
        state, width, end_states = _ROOT, min(window_size, len(item)), set()
        for prefix_length, symbol in enumerate(item, 1):
            state = edges[state][symbol]
            while length[link[state]] >= width:
                state = link[state]
            if prefix_length >= width:
                end_states.add(state)
        for state in end_states:
            items_by_state[state].append(item_index)

    nearest = [_NONE] * len(edges)
    for state in sorted(range(1, len(edges)), key=length.__getitem__):
        nearest[state] = state if state in items_by_state else nearest[link[state]]

    window_items = [items_by_state.get(state, ()) for state in range(len(edges))]
    tables = {
        "link": link,
        "length": length,
        "first_edge": accumulate(map(len, edges), initial=0),
        "edge_symbol": (symbol for out_edges in edges for symbol in sorted(out_edges)),
        "edge_target": (
            out_edges[symbol] for out_edges in edges for symbol in sorted(out_edges)
        ),
        "nearest_with_windows": nearest,
        "first_window": accumulate(map(len, window_items), initial=0),
        "window_item": (
            item_index for item_indices in window_items for item_index in item_indices
        ),
        "item_width": (min(window_size, len(item)) for item in items),
    }
    return {name: array("i", values) for name, values in tables.items()}


def longest_matches(
    automaton: Automaton, symbols: Iterable[int]
) -> Iterator[tuple[int, int]]:
    """Yield the state and length of the longest match ending at each input symbol."""
    link = automaton["link"]
    length = automaton["length"]
    first_edge = automaton["first_edge"]
    edge_symbol = automaton["edge_symbol"]
    edge_target = automaton["edge_target"]
    state, match_length = _ROOT, 0
    for symbol in symbols:
        while True:
            end = first_edge[state + 1]
            edge = bisect_left(edge_symbol, symbol, first_edge[state], end)
            if edge < end and edge_symbol[edge] == symbol:
                state = edge_target[edge]
                match_length = match_length + 1
                break
            if state == _ROOT:
                break
            state = link[state]
            match_length = length[state]
        yield state, match_length


def find_suffix_windows(
    automaton: Automaton, state: int, match_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the width and item index of each window that is a suffix of the given match."""
    nearest = automaton["nearest_with_windows"]
    first_window = automaton["first_window"]
    state = nearest[state]
    while state != _NONE:
        for item_index in automaton["window_item"][
            first_window[state] : first_window[state + 1]
        ]:
            if (width := automaton["item_width"][item_index]) <= match_length:
                yield width, item_index
        state = nearest[automaton["link"][state]]


def _build_states(
    items: Iterable[Iterable[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Build each state's edges, suffix link and max length with the standard online algorithm."""
    edges, link, length = [{}], [_NONE], [0]

    def add_state(out_edges: dict[int, int], suffix_link: int, max_length: int) -> int:
        edges.append(out_edges)
        link.append(suffix_link)
        length.append(max_length)
        return len(edges) - 1

    def get_or_clone_target(state: int, symbol: int) -> int:
        """Return the edge's target state, cloning it if longer sequences also end there."""
        target = edges[state][symbol]
        if length[target] == length[state] + 1:
            return target
        clone = link[target] = add_state(
            dict(edges[target]), link[target], length[state] + 1
        )
        while state != _NONE and edges[state].get(symbol) == target:
            edges[state][symbol] = clone
            state = link[state]
        return clone

    for item in items:
        last = _ROOT
        for symbol in item:
            if symbol in edges[last]:
                last = get_or_clone_target(last, symbol)
                continue
            state, last = last, add_state({}, _ROOT, length[last] + 1)
            while state != _NONE and symbol not in edges[state]:
                edges[state][symbol] = last
                state = link[state]
            if state != _NONE:
                link[last] = get_or_clone_target(state, symbol)
    return edges, link, length
