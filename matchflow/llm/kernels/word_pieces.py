"""Count greedy longest-match WordPiece tokens in a single pass per word (Song et al., 2021)."""

from collections import deque
from collections.abc import Iterable

import pyarrow as pa

_START, _CONTINUATION, _STUCK = 0, 1, -1
_UNKNOWN = 0
_MAX_CACHED_WORDS = 1 << 18
_MAX_CACHED_WORD_BYTES = 64


class Automaton:
    """A byte trie with separate roots for word-initial and continuation tokens.

    When a node has no transition for the next byte, greedy matching pops complete tokens from
    the consumed bytes, leaving a prefix of the next token. Each node stores the number of popped
    tokens and a failure link to that prefix's node, which avoids backtracking.
    """

    def __init__(
        self, start_tokens: Iterable[bytes], continuation_tokens: Iterable[bytes]
    ) -> None:
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, vocabulary in (
            (_START, start_tokens),
            (_CONTINUATION, continuation_tokens),
        ):
            for token in vocabulary:
                node = root
                for byte in token:
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)
        terminal_nodes.discard(_CONTINUATION)
        self._moves = {
            node << 8 | byte: child
            for node, transitions in enumerate(children)
            for byte, child in transitions.items()
        }
        self._pops = [int(node in terminal_nodes) for node in range(len(children))]
        self._failure = [
            _CONTINUATION if n_tokens else _STUCK for n_tokens in self._pops
        ]
        # Link continuation nodes first: a word-initial node may link to one at the same depth.
        for root in (_CONTINUATION, _START):
            queue = deque([root])
            while queue:
                parent = queue.popleft()
                queue.extend(children[parent].values())
                for byte, node in children[parent].items():
                    if node not in terminal_nodes:
                        self._failure[node], n_tokens = self._read(
                            self._failure[parent], [byte]
                        )
                        self._pops[node] = self._pops[parent] + n_tokens

    def _read(self, node: int, text: Iterable[int]) -> tuple[int, int]:
        transitions = self._moves
        pop_counts = self._pops
        failure_links = self._failure
        n_tokens = 0
        for byte in text:
            while (child := transitions.get(node << 8 | byte)) is None:
                if node == _STUCK:
                    return _STUCK, n_tokens
                n_tokens += pop_counts[node]
                node = failure_links[node]
            node = child
        return node, n_tokens

    def count(self, word: bytes) -> int:
        """Return the word's token count, or 0 if greedy matching cannot tokenize it."""
        node, n_tokens = self._read(_START, word)
        while node not in (_CONTINUATION, _STUCK):
            n_tokens += self._pops[node]
            node = self._failure[node]
        return _UNKNOWN if node == _STUCK else n_tokens


class _TokenCountCache(dict):
    def __init__(self, automaton: Automaton) -> None:
        self._count = automaton.count

    def __missing__(self, word: bytes) -> int:
        count = self._count(word)
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = count
        return count


def count_tokens_batch(texts: pa.Array, automaton: Automaton) -> pa.Array:
    """Count the words, tokens and unknown words in each UTF-8 encoded text."""
    get_token_count = _TokenCountCache(automaton).__getitem__
    totals = []
    for text in texts:
        counts = list(map(get_token_count, text.as_py().split()))
        n_unknown = counts.count(_UNKNOWN)
        totals.append((len(counts), sum(counts) + n_unknown, n_unknown))
    fields = [(name, pa.int64()) for name in ("n_words", "n_tokens", "n_unknown")]
    return pa.array(totals, pa.struct(fields))
