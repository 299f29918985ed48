"""Brute-force, pure Python reference implementations to test the library against."""

import heapq
import math
import re
import unicodedata
from collections import Counter, defaultdict

SPACE = " \t\n\x0b\f\r"
START_STATE = ("", "")


def tokens(body: str | None) -> list[str]:
    return [
        token
        for token in re.findall("[a-z]+", (body or "").lower())
        if len(token) <= 76
    ]


def letter_ratio(body: str | None) -> float | None:
    non_whitespace = [character for character in body or "" if character not in SPACE]
    letters = [c for c in non_whitespace if unicodedata.category(c).startswith("L")]
    return len(letters) / len(non_whitespace) if non_whitespace else None


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


class TrigramModel:
    """An in-memory trigram language model."""

    def __init__(self, rows):
        self.counts = defaultdict(dict)
        for w1, w2, w3, n in rows:
            self.counts[w1, w2][w3] = n
        self.chances = {
            state: {word: n / sum(counts.values()) for word, n in counts.items()}
            for state, counts in self.counts.items()
        }

    def greedy_words(self, state) -> list[str] | None:
        """Return the words produced by greedy decoding, or None if it never terminates."""
        visited, words = set(), []
        while state not in visited:
            visited.add(state)
            word = min((-n, word) for word, n in self.counts[state].items())[1]
            if not word:
                return words
            words.append(word)
            state = (state[1], word)
        return None

    def length_distribution(self, max_words: int) -> list[float]:
        mass = Counter({START_STATE: 1.0})
        length_probs = []
        for _ in range(max_words + 1):
            prev_mass, mass = mass, Counter()
            for state, state_prob in prev_mass.items():
                for word, prob in self.chances[state].items():
                    mass[(state[1], word) if word else None] += state_prob * prob
            length_probs.append(mass.pop(None, 0.0))
        return length_probs

    def expected_lengths(self, max_words: int) -> dict:
        expected = dict.fromkeys(self.chances, 0.0)
        for _ in range(max_words):
            expected = {
                state: math.fsum(
                    p * (1 + expected[state[1], w]) for w, p in probs.items() if w
                )
                for state, probs in self.chances.items()
            }
        return expected

    def best_log_probability(self, state) -> float:
        """Return the log probability of the most likely completion, using Dijkstra's algorithm."""
        queue, visited = [(0.0, state)], set()
        while True:
            cost, state = heapq.heappop(queue)
            if not state:
                return -cost
            if state not in visited:
                visited.add(state)
                for word, prob in self.chances[state].items():
                    next_state = (state[1], word) if word else ()
                    heapq.heappush(queue, (cost - math.log(prob), next_state))

    def steps(self, state, sentence: str, ended: bool = True) -> list[tuple]:
        """Return the ``(state, word)`` transitions that generate ``sentence`` from ``state``."""
        words = sentence.split(" ") if sentence else []
        if state[1]:
            assert words.pop(0) == state[1]
        transitions = []
        for word in words + [""] * ended:
            assert word in self.chances[state]
            transitions.append((state, word))
            state = (state[1], word)
        return transitions


class TfidfIndex:
    """In-memory TF-IDF scores and summaries for records with a ``uuid`` and a ``body``."""

    def __init__(self, records: list[dict], stop_words):
        freq = Counter(
            token for record in records for token in set(tokens(record["body"]))
        )
        terms = {
            t
            for t in freq
            if len(t) > 2 and freq[t] > 1 and not re.search(r"(.)\1{4}", t)
        }
        self.messages = {record["uuid"]: record for record in records}
        term_counts = {
            uuid: Counter(
                t for t in tokens(record["body"]) if t in terms and t not in stop_words
            )
            for uuid, record in self.messages.items()
        }
        self.df = Counter(term for counts in term_counts.values() for term in counts)
        idf = {
            term: math.log(len(records) / doc_freq)
            for term, doc_freq in self.df.items()
        }
        self.scores = {
            uuid: {
                t: (0.5 + 0.5 * tf / max(counts.values())) * idf[t]
                for t, tf in counts.items()
            }
            for uuid, counts in term_counts.items()
            if counts
        }
        self.summaries = {
            uuid: top_n_keys(scores, 10) for uuid, scores in self.scores.items()
        }

    def totals(self, terms, docs: dict) -> dict[str, float]:
        """Sum the scores of ``terms`` for each message whose entry in ``docs`` contains them all."""
        matches = [
            uuid for uuid, doc in docs.items() if terms and set(terms) <= set(doc)
        ]
        return {
            uuid: sum(self.scores[uuid][term] for term in terms) for uuid in matches
        }

    def times(self, uuids) -> list[int]:
        """Return the sorted, non-null sent timestamps of the given messages."""
        return sorted(
            t
            for uuid in uuids
            if (t := self.messages[uuid]["date_utc_epoch"]) is not None
        )


def top_n_keys(scores: dict, n: int, decimals: int = 9) -> list:
    """Return the top ``n`` keys by rounded score, breaking ties by the smallest key."""
    return sorted(scores, key=lambda key: (-round(scores[key], decimals), key))[:n]
