"""A bidirectional LSTM in numpy that tells a page's main text from everything around it.

Each block is read as the hashed names around it, its hashed words, its length and how much
of it is links. One pass down the page and one up give every block the context of the
whole page before it is judged.
"""

import io

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokewise.llm.page_blocks import PATH_BITS
from spokewise.llm.words import Words

HIDDEN = 16
WORD_BUCKETS = 128
# Words tell less than what surrounds them; at full scale the network would learn them by heart.
WORD_SCALE = 0.2
INPUTS = PATH_BITS + WORD_BUCKETS + 3
# Pages are judged side by side, up to this many blocks with the padding between them.
BATCH_BLOCKS = 16_384


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def path_vectors(paths: list[int]) -> np.ndarray:
    data = b"".join(path.to_bytes(PATH_BITS // 8, "little") for path in paths)
    bits = np.unpackbits(np.frombuffer(data, dtype=np.uint8), bitorder="little")
    return bits.reshape(len(paths), PATH_BITS).astype(np.float32)


def text_vectors(blocks: list) -> np.ndarray:
    """Shares of hashed words, length, links and a constant for each block."""
    words = Words(pc.utf8_lower(pa.array([b.text for b in blocks], pa.large_string())))
    count = np.diff(words.first)
    cell = np.repeat(np.arange(len(blocks)), count) * WORD_BUCKETS + (words.hashes % WORD_BUCKETS).astype(np.int64)
    shares = np.bincount(cell, minlength=len(blocks) * WORD_BUCKETS).reshape(len(blocks), WORD_BUCKETS)
    shares = WORD_SCALE * shares / np.sqrt(np.maximum(count, 1))[:, None]
    rest = np.column_stack([np.log1p(count) / 3, [b.link_share for b in blocks], np.ones(len(blocks))])
    return np.hstack([shares, rest]).astype(np.float32)


class PagesSideBySide:
    """Pages as columns of blocks; ``row`` and ``column`` tell where each block lies."""

    def __init__(self, pages: list, texts: np.ndarray):
        sizes = np.array([len(page) for page in pages])
        numbers = {}
        self.path = np.array([numbers.setdefault(b.path, len(numbers)) for page in pages for b in page])
        self.paths, self.texts = path_vectors(list(numbers)), texts
        self.column = np.repeat(np.arange(len(pages)), sizes)
        self.row = np.arange(len(self.path)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.shape = sizes.max(), len(pages)
        self.mask = self.spread(np.ones((len(self.path), 1)))

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Values of blocks at their places, and zeros below shorter pages."""
        out = np.zeros((*self.shape, values.shape[1]), dtype=np.float32)
        out[self.row, self.column] = values
        return out

    def input_slopes(self, slopes: np.ndarray) -> np.ndarray:
        """Slopes of the weights that turn inputs into values with these slopes."""
        by_path = np.zeros((len(self.paths), slopes.shape[1]), dtype=np.float32)
        np.add.at(by_path, self.path, slopes)
        return np.concatenate([self.paths.T @ by_path, self.texts.T @ slopes])


class BlockLabeller:
    def __init__(self, seed: int = 3):
        pick = np.random.default_rng(seed)
        scale = lambda rows, columns, size: (pick.standard_normal((rows, columns)) * size).astype(np.float32)
        self.weights = {
            "inputs": scale(INPUTS, 8 * HIDDEN, 0.05),
            "down": scale(HIDDEN, 4 * HIDDEN, 0.2),
            "up": scale(HIDDEN, 4 * HIDDEN, 0.2),
            "output": scale(2 * HIDDEN + 1, 1, 0.2),
            "direct": np.zeros((INPUTS, 1), dtype=np.float32),
        }

    def _read(self, gates: np.ndarray, mask: np.ndarray, recurrent: np.ndarray, memory: list | None = None) -> np.ndarray:
        """States after each step of one direction; ``memory`` collects what learning needs."""
        state = cell = np.zeros((gates.shape[1], HIDDEN), dtype=np.float32)
        out = np.empty((*gates.shape[:2], HIDDEN), dtype=np.float32)
        for t in range(len(gates)):
            mixed = gates[t] + state @ recurrent
            opened = _sigmoid(mixed[:, : 3 * HIDDEN])
            take, keep, show = opened[:, :HIDDEN], opened[:, HIDDEN : 2 * HIDDEN], opened[:, 2 * HIDDEN :]
            new = np.tanh(mixed[:, 3 * HIDDEN :])
            before, cell = cell, (keep * cell + take * new) * mask[t]
            shown = np.tanh(cell)
            if memory is not None:
                memory.append((state, before, take, keep, show, new, shown))
            state = show * shown * mask[t]
            out[t] = state
        return out

    def _learn_back(self, slopes: np.ndarray, mask: np.ndarray, recurrent: np.ndarray, memory: list):
        """Slopes of the gates and of the recurrent weights, from those of the states."""
        gates = np.empty((*slopes.shape[:2], 4 * HIDDEN), dtype=np.float32)
        total, to_state, to_cell = np.zeros_like(recurrent), 0, 0
        for t in range(len(slopes) - 1, -1, -1):
            state, before, take, keep, show, new, shown = memory[t]
            here = (slopes[t] + to_state) * mask[t]
            cell = (to_cell + here * show * (1 - shown**2)) * mask[t]
            gates[t] = np.hstack(
                [
                    cell * new * take * (1 - take),
                    cell * before * keep * (1 - keep),
                    here * shown * show * (1 - show),
                    cell * take * (1 - new**2),
                ]
            )
            total += state.T @ gates[t]
            to_state, to_cell = gates[t] @ recurrent.T, cell * keep
        return gates, total

    def fit(self, pages: list, labels: list, epochs: int = 12, batch: int = 32, rate: float = 0.02, seed: int = 4) -> None:
        """Learn from pages (lists of blocks) and whether each block is main text, by Adam."""
        texts = [text_vectors(page) for page in pages]
        pick, step, steps = np.random.default_rng(seed), 0, epochs * -(-len(pages) // batch)
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        for _ in range(epochs):
            # Pages of similar length go together, which saves steps over padding.
            order = np.argsort([len(page) * pick.uniform(0.8, 1.25) for page in pages])
            for at in pick.permutation(-(-len(order) // batch)):
                chosen = order[at * batch : (at + 1) * batch]
                laid = PagesSideBySide([pages[i] for i in chosen], np.concatenate([texts[i] for i in chosen]))
                step += 1
                size = rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                for name, slope in self._slopes(laid, np.concatenate([labels[i] for i in chosen])).items():
                    mean, spread = moments[name]
                    mean += 0.1 * (slope - mean)
                    spread += 0.001 * (slope**2 - spread)
                    self.weights[name] -= (size * mean / (np.sqrt(spread) + 1e-8)).astype(np.float32)

    def _states(self, laid: "PagesSideBySide", memories=(None, None)) -> np.ndarray:
        """What is known at each block after reading down to it and up to it, and a constant."""
        w, half = self.weights, 4 * HIDDEN
        # Many blocks share their surroundings, which are weighed once.
        around = laid.paths @ w["inputs"][:PATH_BITS]
        gates = laid.spread(around[laid.path] + laid.texts @ w["inputs"][PATH_BITS:])
        down = self._read(gates[:, :, :half], laid.mask, w["down"], memories[0])
        up = self._read(gates[::-1, :, half:], laid.mask[::-1], w["up"], memories[1])[::-1]
        return np.concatenate([down, up, np.ones_like(laid.mask)], axis=2)[laid.row, laid.column]

    def _scores(self, laid: "PagesSideBySide", states: np.ndarray) -> np.ndarray:
        """Above zero for main text, by the context and by the block itself."""
        own = (laid.paths @ self.weights["direct"][:PATH_BITS])[laid.path] + laid.texts @ self.weights["direct"][PATH_BITS:]
        return states @ self.weights["output"] + own

    def _slopes(self, laid: "PagesSideBySide", truth: np.ndarray) -> dict:
        w, down, up = self.weights, [], []
        states = self._states(laid, (down, up))
        wrong = (_sigmoid(self._scores(laid, states)) - truth[:, None]) / len(truth)
        to_states = laid.spread(wrong @ w["output"].T)
        down_gates, down_slopes = self._learn_back(to_states[:, :, :HIDDEN], laid.mask, w["down"], down)
        up_gates, up_slopes = self._learn_back(to_states[::-1, :, HIDDEN:-1], laid.mask[::-1], w["up"], up)
        gates = np.concatenate([down_gates, up_gates[::-1]], axis=2)[laid.row, laid.column]
        return {
            "inputs": laid.input_slopes(gates),
            "direct": laid.input_slopes(wrong),
            "down": down_slopes,
            "up": up_slopes,
            "output": states.T @ wrong,
        }

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.weights)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "BlockLabeller":
        labeller = cls()
        with np.load(io.BytesIO(data)) as weights:
            labeller.weights = dict(weights)
        return labeller

    def main_blocks(self, pages: list) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        found = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        start = 0
        while start < len(order):
            stop = start + 1
            while stop < len(order) and (stop + 1 - start) * len(pages[order[stop]]) <= BATCH_BLOCKS:
                stop += 1
            chosen = order[start:stop]
            for i, answer in zip(chosen, self._judge([pages[i] for i in chosen])):
                found[i] = answer
            start = stop
        return found

    def _judge(self, pages: list) -> list[np.ndarray]:
        laid = PagesSideBySide(pages, text_vectors([b for page in pages for b in page]))
        main = self._scores(laid, self._states(laid))[:, 0] > 0
        return np.split(main, np.cumsum([len(page) for page in pages])[:-1])
