"""Score document quality line by line with a linear-chain conditional random field (CRF).

Each line is labelled good or bad. Its emission score depends on its own features and those of the
adjacent lines, and a transition weight favours equal adjacent labels. Forward-backward gives each
line's marginal probability of being good. The document score is the length-weighted mean of these
marginals, i.e. the expected fraction of good text.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillhouse.llm import arrays
from tillhouse.llm.documents import sample_labelled_documents
from tillhouse.llm.optimise import minimise, sigmoid
from tillhouse.llm.texts import Lines, TextFunction, Texts, Words, flag_duplicate_hashes

# Each byte class gives one feature, based on the fraction of a line's bytes in that class.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"|/\\<>[]{}=_\t",
    b"#*$%&@^~+`",
)
SENTENCE_ENDS = b".!?\"'"
NUM_FEATURES = len(BYTE_CLASSES) + 11
PENALTY = 1.0


def extract_line_features(column: pa.Array) -> tuple[np.ndarray, Lines]:
    """Return a matrix of `NUM_FEATURES` language-independent features per line, and the lines."""
    texts = Texts(column)
    words = Words(texts)
    lines = Lines(texts, words)
    n_bytes = np.diff(lines.byte_bounds)
    n_words = np.diff(lines.word_bounds)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(values, lines.word_bounds) / np.maximum(n_words, 1)

    def byte_fraction(byte_class: bytes) -> np.ndarray:
        mask = texts.data.tobytes().translate(
            bytes(byte in byte_class for byte in range(256))
        )
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        return np.diff(np.searchsorted(positions, lines.byte_bounds)) / n_bytes

    pos_in_line = arrays.concat_ranges(np.zeros_like(n_words), n_words)
    lag1_hashes, lag2_hashes = (
        np.roll(words.hashes, lag) * (pos_in_line >= lag) for lag in (1, 2)
    )
    trigram_hashes = (
        arrays.mix64(arrays.mix64(lag2_hashes) + lag1_hashes) + words.hashes
    )
    last_bytes = texts.data[words.starts + words.lengths - 1]
    ends_sentence = np.isin(last_bytes, list(SENTENCE_ENDS))
    features = [
        *(np.sqrt(byte_fraction(byte_class)) for byte_class in BYTE_CLASSES),
        np.log(n_bytes),
        n_words == 0,
        n_words < 4,
        np.log1p(mean_over_words(words.lengths)),
        mean_over_words(words.lengths <= 3),
        mean_over_words(ends_sentence),
        arrays.segment_sums(
            ends_sentence & (np.roll(pos_in_line, -1) == 0), lines.word_bounds
        ),
        mean_over_words(words.hashes == lag1_hashes),
        mean_over_words(flag_duplicate_hashes(words.hashes, lines.word_bounds)[0]),
        mean_over_words(flag_duplicate_hashes(trigram_hashes, words.bounds)[1]),
        lines.repeated(),
    ]
    return np.column_stack(features), lines


class _ContextFeatures:
    """Implicit design matrix of line and adjacent-line features, boundary flags and a bias term.

    The matrix has `3 * NUM_FEATURES + 3` columns. It is only used in products, never materialised.
    """

    def __init__(self, features: np.ndarray, offsets: np.ndarray):
        self._features = features
        self._first = arrays.run_start_mask(arrays.parent_indices(offsets))
        self._last = np.roll(self._first, -1)

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        current, left, right = weights[:-3].reshape(3, -1) @ self._features.T
        left = np.where(self._first, weights[-3], np.roll(left, 1))
        return (
            current
            + left
            + np.where(self._last, weights[-2], np.roll(right, -1))
            + weights[-1]
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        shifted = [
            errors,
            np.roll(errors * ~self._first, -1),
            np.roll(errors * ~self._last, 1),
        ]
        bias_gradients = errors @ self._first, errors @ self._last, errors.sum()
        return np.append(shifted @ self._features, bias_gradients)


def _forward_messages(
    emissions: np.ndarray, positions: np.ndarray, transition_weight: float
) -> np.ndarray:
    """Compute each line's forward message from the earlier lines in its chain, as log odds.

    Each line is a 2x2 transfer matrix. A prefix scan multiplies them, doubling its stride at each
    step, so a document of a million lines takes twenty steps.
    """
    transition = sigmoid(transition_weight * np.array([[1, -1], [-1, 1]]))
    transfers = (
        sigmoid(np.stack([-emissions, emissions]))[:, None] * transition[..., None]
    )
    stride = 1
    while len(idx := np.flatnonzero(positions >= stride)):
        products = np.einsum(
            "ijn,jkn->ikn", transfers[..., idx - stride], transfers[..., idx]
        )
        transfers[..., idx] = products / products.sum(axis=(0, 1))
        stride *= 2
    p_bad, p_good = transfers.sum(axis=0)
    return np.where(positions > 0, np.roll(np.log(p_good / p_bad), 1), 0)


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, float, float]:
    """Run the forward-backward algorithm on the chains delimited by `offsets`.

    A labelling scores `emissions` per good line and `transition_weight` per pair of equal adjacent
    labels. Returns each line's marginal probability of being good and, summed over the chains, the
    expected number of equal adjacent pairs and the log partition function.
    """
    lengths = np.diff(offsets)
    positions = arrays.concat_ranges(np.zeros_like(lengths), lengths)
    remaining = np.repeat(lengths - 1, lengths) - positions
    forward = emissions + _forward_messages(emissions, positions, transition_weight)
    backward = (
        emissions
        + _forward_messages(emissions[::-1], remaining[::-1], transition_weight)[::-1]
    )

    right_idx = np.flatnonzero(positions)
    left = forward[right_idx - 1]
    right = backward[right_idx]
    p_equal = sigmoid(
        transition_weight + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    )
    log_partition = np.logaddexp(transition_weight, left).sum()
    log_partition += np.logaddexp(0, forward[offsets[1:] - 1]).sum()
    return sigmoid(forward + backward - emissions), p_equal.sum(), log_partition


@dataclass(frozen=True)
class LineQualityModel:
    """A fitted CRF: its weights and feature standardisation parameters."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    agreement: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_documents: int = 10_000,
        max_lines: int = 200_000,
    ) -> Self:
        """Fit on documents labelled 1 (good) or 0. Each line inherits its document's label.

        The sample is limited to `max_documents` ids and `max_lines` lines. Documents are
        concatenated in pairs so that the CRF also sees transitions between good and bad text.
        If there are no labels, the model predicts 0.5 for every line.
        """

        def extract_features(column: pa.Array) -> pa.Array:
            features, lines = extract_line_features(column)
            rows = arrays.to_list_array(
                features.ravel(), NUM_FEATURES * np.arange(len(features) + 1)
            )
            return pc.list_slice(arrays.to_list_array(rows, lines.bounds), 0, max_lines)

        sample = (
            sample_labelled_documents(docs, labels, label_col, max_documents)
            .withColumn(
                "lines", TextFunction(extract_features, "array<array<double>>")("text")
            )
            .selectExpr(
                "xxhash64(doc_id, text) AS doc", "label", "posexplode_outer(lines)"
            )
            .orderBy("doc", "pos")
            .limit(max_lines)
            .toArrow()
        )
        if not len(sample):
            return cls(
                np.zeros(NUM_FEATURES),
                np.ones(NUM_FEATURES),
                np.zeros(3 * NUM_FEATURES + 3),
                0.0,
            )
        features = arrays.flatten_lists(sample["col"])[0].reshape(-1, NUM_FEATURES)
        doc_starts = arrays.run_offsets(sample["doc"].to_numpy())[:-1]
        # In each group of three documents, the first two share a chain and the third has its own.
        offsets = np.append(
            doc_starts[np.arange(len(doc_starts)) % 3 != 1], len(sample)
        )
        return cls.fit_chains(features, sample["label"].to_numpy() > 0, offsets)

    @classmethod
    def fit_chains(
        cls, features: np.ndarray, is_good: np.ndarray, offsets: np.ndarray
    ) -> Self:
        """Maximise the L2-regularised conditional likelihood of labelled chains of lines."""
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 0.05)
        inputs = _ContextFeatures((features - mean) / std, offsets)
        n_equal = np.count_nonzero(
            ~arrays.run_start_mask(is_good)
            & ~arrays.run_start_mask(arrays.parent_indices(offsets))
        )

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = inputs.evidence(parameters[:-1])
            transition_weight = parameters[-1]
            marginals, expected_equal, log_partition = forward_backward(
                emissions, offsets, transition_weight
            )
            loss = (
                log_partition - emissions[is_good].sum() - transition_weight * n_equal
            )
            gradient = np.append(
                inputs.gradient(marginals - is_good), expected_equal - n_equal
            )
            return (
                loss + PENALTY * (parameters @ parameters) / 2,
                gradient + PENALTY * parameters,
            )

        parameters = minimise(objective, 3 * NUM_FEATURES + 4, tolerance=1e-4)
        return cls(mean, std, parameters[:-1], parameters[-1])

    def _judge(self, column: pa.Array) -> pa.Array:
        features, lines = extract_line_features(column)
        features -= self.centre
        features /= self.spread
        emissions = _ContextFeatures(features, lines.bounds).evidence(self.weights)
        p_good, _, _ = forward_backward(emissions, lines.bounds, self.agreement)
        lengths = np.diff(lines.byte_bounds)
        scores = arrays.segment_sums(
            p_good * lengths, lines.bounds
        ) / arrays.segment_sums(lengths, lines.bounds)
        fields = [np.clip(scores, 0, 1), arrays.to_list_array(p_good, lines.bounds)]
        return pa.StructArray.from_arrays(fields, ["score", "line_scores"])

    def judge(self, text: Column | str) -> Column:
        """Return a struct column of `score` and `line_scores`, all from 0 (bad) to 1 (good).

        Lines are weighted by byte length including the newline, so null or empty text counts as
        one empty line and is still scored. The result depends only on the text, at any length.
        """
        return TextFunction(self._judge, "score double, line_scores array<double>")(
            text
        )
