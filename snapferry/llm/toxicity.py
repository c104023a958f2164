"""Score toxicity with a bidirectional recurrent network over overlapping windows of each text.

A word's input is its own embedding concatenated with the pooled embeddings of its character n-grams, so the model
generalizes to unseen forms of a known insult. A text's odds of being toxic are the mean of its windows' odds: one
clearly toxic window is decisive, while an ambiguous word needs further evidence. Labels exist only for whole texts.
With such weak supervision, an embedding for every word would overfit, so the vocabulary is limited to the most
frequent words and to markers: words and n-grams that are significantly associated with toxic texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct, xxhash64

from snapferry.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from snapferry.llm.tasks import (
    split_into_blocks,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
    sanitize_text,
)
from snapferry.llm.words import (
    Words,
    strings_to_bytes,
    hash_strings,
    find_indices,
    hash_spans,
)
from snapferry.operators.relational import lookup_join, union_all
from snapferry.operators.survivors import deduplicate_by_key
from snapferry.runtime import create_lookup_table

TOXICITY_THRESHOLD = 0.7

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”‘’…"
_NGRAM_BYTE_SIZES = (3, 5, 7)
_WINDOWS_PER_BATCH = 512
# Minimum ratio of toxic to non-toxic frequency for a word or n-gram to qualify as a marker.
_MARKER_RATIO = 8
_PRIOR_WINDOWS = 4
_DRAWS = 3
# The odds that a text is labelled toxic regardless of its content.
_LABEL_NOISE_RATE = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """Network architecture and training hyperparameters.

    Training uses at most `sample_docs` labelled texts totalling at most `sample_bytes`, with both limits split
    evenly between the two labels. Texts are sampled whole, by content hash.
    """

    window: int = 32
    stride: int = 24
    embedding: int = 8
    hidden: int = 8
    common_words: int = 128
    markers: int = 4000
    sample_docs: int = 5000
    sample_bytes: int = 16 << 20
    steps: int = 160
    batch_docs: int = 24
    rate: float = 0.02
    decay: float = 0.02
    seed: int = 7


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model. `words` and `grams` hold the vocabulary keys; word embedding 0 is for out-of-vocabulary words."""

    settings: ToxicitySettings
    words: np.ndarray
    grams: np.ndarray
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        inputs = _ModelInputs(self, _NormalizedTexts(texts))
        logits = self.window_logits(inputs.vectors(), inputs.windows)
        return sigmoid(_pool_logits(logits, np.diff(inputs.offsets)))

    def window_logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [
                ForwardPass(self.weights, _gather_windows(vectors, batch)).logits
                for batch in batches
            ]
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train the network on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Other labels, including null, are ignored, and a text with conflicting labels counts as toxic. Null text is
    treated as empty. An empty text is always added as a negative example, so with no labels nothing is toxic.
    """
    return fit_network(*_sample_labelled_texts(docs, labels, settings), settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, from 0 to 1, and `predicted`, which is 1 if the score is at least `TOXICITY_THRESHOLD`.

    Only `text` is read, without truncation; null is treated as empty. Existing columns with these two names are
    overwritten. Duplicate rows get the same score, and empty input yields empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = map_texts(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "text",
        "double",
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, preserving the input schema."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter("predicted = 0").select("row.*")


def fit_network(
    texts: pa.Array, toxic: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Fit the network on in-memory texts, using class-balanced mini-batches."""
    texts, toxic = pa.concat_arrays(
        [pa.array([""]), texts.cast(pa.string())]
    ), np.append(False, toxic.astype(bool))
    unique_indices = _deduplicate_texts(texts, toxic)
    normalized, toxic = (
        _NormalizedTexts(texts.take(unique_indices)),
        toxic[unique_indices],
    )
    rng = np.random.default_rng(settings.seed)
    model = _init_model(normalized, toxic, settings, rng)
    inputs = _ModelInputs(model, normalized)
    optimizer = Adam(model.weights, settings.decay)
    class_indices = [np.flatnonzero(toxic == label) for label in np.unique(toxic)]
    for step in range(settings.steps):
        batch = np.concatenate(
            [rng.choice(indices, settings.batch_docs // 2) for indices in class_indices]
        )
        window_counts = np.diff(inputs.offsets)[batch]
        vectors = inputs.vectors()
        windows = inputs.windows[concat_ranges(inputs.offsets[batch], window_counts)]
        logits = model.window_logits(vectors, windows)
        # Sampling windows in proportion to their odds gives an unbiased gradient of the pooled logit.
        window_docs, doc_starts = (
            np.repeat(np.arange(len(batch)), window_counts),
            sizes_to_offsets(window_counts)[:-1],
        )
        noisy_logits = logits + rng.gumbel(size=(_DRAWS, len(logits)))
        sampled_windows = windows[
            np.concatenate(
                [np.lexsort((-draw, window_docs))[doc_starts] for draw in noisy_logits]
            )
        ]
        grad_logits = np.tile(
            _loss_gradient(sigmoid(_pool_logits(logits, window_counts)), toxic[batch]),
            _DRAWS,
        ) / len(sampled_windows)
        gradients, grad_inputs = ForwardPass(
            model.weights, _gather_windows(vectors, sampled_windows), training=True
        ).gradients(grad_logits)
        gradients |= inputs.gradients(vectors, sampled_windows, grad_inputs)
        optimizer.step(gradients, settings.rate * min(1, 2 - 2 * step / settings.steps))
    return model


def _pool_logits(logits: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Return the log of each text's mean window odds, smoothed by a prior of extra non-toxic windows."""
    return np.logaddexp.reduceat(
        logits.astype(np.float64), sizes_to_offsets(window_counts)[:-1]
    ) - np.log1p(window_counts / _PRIOR_WINDOWS)


def _loss_gradient(scores: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Return the log-loss gradient with respect to the logit, damped for toxic-labelled texts that score near zero."""
    return np.where(
        toxic, (scores - 1) * scores / (scores + _LABEL_NOISE_RATE), scores
    ).astype(np.float32)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct texts and their labels within the configured limits. Only sampled texts are shuffled or collected."""
    valid_labels = (
        labels.selectExpr("doc_id", "int(toxic) AS toxic")
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "checksum", xxhash64("text")
    )
    sizes = lookup_join(
        texts.select("doc_id", "checksum", octet_length("text").alias("size")),
        valid_labels,
        "doc_id",
        "inner",
    )
    sizes = sizes.groupBy("checksum", "size").agg(F.max("toxic").alias("toxic"))
    candidates = union_all(
        sizes.filter(col("toxic") == label)
        .orderBy("checksum")
        .limit(settings.sample_docs // 2)
        for label in (0, 1)
    )
    remaining_bytes = [settings.sample_bytes // 2] * 2
    selected = []
    for checksum, size, label in sorted(candidates.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected.append({"checksum": checksum, "toxic": label})
    selected_df = create_lookup_table(
        docs.sparkSession, selected, "checksum bigint, toxic int"
    )
    sample = (
        deduplicate_by_key(
            texts.drop("doc_id").join(selected_df, "checksum"), ["checksum"]
        )
        .toArrow()
        .sort_by("checksum")
    )
    return sample["text"].combine_chunks(), sample["toxic"].to_numpy()


def _deduplicate_texts(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Return the index of one text per label and five-word-shingle MinHash; near-duplicates add no evidence."""
    min_hashes = []
    for block in split_into_blocks(texts):
        words = Words(texts[block])
        shingle_counts = np.maximum(words.counts - 4, 1)
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        hashes = hash_spans(
            words.hashes(),
            starts,
            starts + np.repeat(np.minimum(words.counts, 5), shingle_counts),
        )
        min_hashes.append(
            np.minimum.reduceat(hashes, sizes_to_offsets(shingle_counts)[:-1])
        )
    return np.unique(
        np.concatenate(min_hashes) + toxic.astype(np.uint64), return_index=True
    )[1]


class _NormalizedTexts:
    """Dictionary-encoded texts: `codes` index into `forms`, the distinct lowercased words with outer punctuation trimmed."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        encoded = pc.utf8_lower(
            pc.utf8_trim(words.distinct, _PUNCTUATION)
        ).dictionary_encode()
        self.forms = encoded.dictionary
        self.codes = encoded.indices.to_numpy()[words.codes]
        self.counts = words.counts

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and hash key of each word form."""
        return np.arange(len(self.forms)), hash_strings(self.forms)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the form index and packed-byte key of every `size`-byte n-gram in the space-padded forms."""
        data, offsets = strings_to_bytes(
            pc.binary_join_element_wise("", self.forms, "", " ")
        )
        counts = np.maximum(np.diff(offsets) - size + 1, 0)
        strided_view = np.ndarray(
            len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
        )
        keys = strided_view[concat_ranges(offsets[:-1], counts)] & np.uint64(
            256**size - 1
        )
        return np.repeat(np.arange(len(counts), dtype=np.int32), counts), keys


class _FeatureStats:
    """Document frequencies used to select the words and n-grams associated with a sample's toxic texts."""

    def __init__(self, normalized: _NormalizedTexts, toxic: np.ndarray):
        form_doc_pairs = np.sort(
            normalized.codes.astype(np.int64) * len(toxic)
            + np.repeat(np.arange(len(toxic)), normalized.counts)
        )
        forms, self._docs = np.divmod(
            form_doc_pairs[mark_run_starts(form_doc_pairs)], len(toxic)
        )
        self._toxic = toxic
        self.docs_by_form = np.bincount(forms, minlength=len(normalized.forms))
        self._toxic_by_form = np.bincount(
            forms, toxic[self._docs], len(normalized.forms)
        )
        self._chance = (self._toxic_by_form.sum() + 1) / (len(forms) + 2)

    def markers(self, forms: np.ndarray, keys: np.ndarray, limit: int) -> np.ndarray:
        """Select up to `limit` of the forms' keys that are significantly overrepresented in toxic texts.

        Occurrences are counted once per text and form, so a stem counts once for each of its inflections. To
        correct for multiple comparisons, each score is penalized by the log of the number of keys that are at least
        as frequent. A key must also appear in at least three toxic texts.
        """
        encoded = pa.array(keys).dictionary_encode()
        codes = encoded.indices.to_numpy()
        total_counts, toxic_counts = (
            np.bincount(codes, counts[forms])
            for counts in (self.docs_by_form, self._toxic_by_form)
        )
        n_comparisons = len(total_counts) - np.searchsorted(
            np.sort(total_counts), total_counts
        )
        scores = self._surprise(toxic_counts, total_counts) - np.log(n_comparisons)
        candidates = np.flatnonzero(scores[codes] > 0)
        counts = self.docs_by_form[forms[candidates]]
        docs = self._docs[
            concat_ranges(
                sizes_to_offsets(self.docs_by_form)[forms[candidates]], counts
            )
        ]
        candidate_codes, docs = np.divmod(
            np.unique(
                np.repeat(codes[candidates].astype(np.int64), counts) << 32 | docs
            ),
            1 << 32,
        )
        toxic_doc_freq = np.bincount(
            candidate_codes, self._toxic[docs], len(total_counts)
        )
        ranked = np.argsort(-scores, kind="stable")
        return encoded.dictionary.to_numpy()[
            ranked[toxic_doc_freq[ranked] >= 3][:limit]
        ]

    def _surprise(
        self, toxic_counts: np.ndarray, total_counts: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood ratio against the base rate, or 0 where the effect size is too small."""
        toxic_rate = toxic_counts / self._chance / total_counts
        other_rate = (total_counts - toxic_counts) / (1 - self._chance) / total_counts
        log_ratio = toxic_counts * np.log(toxic_rate + 1e-12) + (
            total_counts - toxic_counts
        ) * np.log(other_rate + 1e-12)
        return np.where(toxic_rate >= _MARKER_RATIO * other_rate, log_ratio, 0)


def _init_model(
    normalized: _NormalizedTexts,
    toxic: np.ndarray,
    settings: ToxicitySettings,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Build the vocabularies and initial weights. Markers start with similar embeddings, so learning transfers between them."""
    stats, (forms, keys) = _FeatureStats(normalized, toxic), normalized.whole()
    marker_limit = settings.markers // (len(_NGRAM_BYTE_SIZES) + 1)
    markers = stats.markers(forms, keys, marker_limit)
    words = np.union1d(
        markers,
        keys[np.argsort(-stats.docs_by_form, kind="stable")[: settings.common_words]],
    )
    grams = np.concatenate(
        [
            stats.markers(*normalized.grams(size), marker_limit)
            for size in _NGRAM_BYTE_SIZES
        ]
    )
    weights = init_weights(2 * settings.embedding, settings.hidden, rng)
    marker_strengths = {
        "words": np.append(False, np.isin(words, markers)),
        "grams": np.full(len(grams), 0.2),
    }
    for name, strengths in marker_strengths.items():
        embeddings = 0.5 * strengths[:, None] + rng.normal(
            0, 0.01, (len(strengths), settings.embedding)
        )
        weights[name] = embeddings.astype(np.float32)
    return ToxicityModel(settings, words, grams, weights)


class _ModelInputs:
    """Texts encoded as `windows` of row indices into a table of input vectors; text i's windows start at `offsets[i]`.

    Row 0 is shared by all words with no word or n-gram embedding, and pads texts shorter than a window. The last
    window of a text is aligned to its end.
    """

    def __init__(self, model: ToxicityModel, normalized: _NormalizedTexts):
        self._weights = model.weights
        word_ids = find_indices(model.words, normalized.whole()[1]) + 1
        gram_lookups = [
            (forms, find_indices(model.grams, keys))
            for forms, keys in map(normalized.grams, _NGRAM_BYTE_SIZES)
        ]
        gram_forms, self._gram_ids = np.hstack(
            [np.stack([forms[ids >= 0], ids[ids >= 0]]) for forms, ids in gram_lookups]
        )
        has_embedding = word_ids > 0
        has_embedding[gram_forms] = True
        rows = (np.cumsum(has_embedding) * has_embedding).astype(np.int32)
        self._word_ids = np.append(0, word_ids[has_embedding])
        self._gram_rows = rows[gram_forms]

        window = model.settings.window
        stride = model.settings.stride
        last_start = np.maximum(normalized.counts - window, 0)
        window_counts = -(-last_start // stride) + 1
        padded_offsets = sizes_to_offsets(last_start + window)
        tokens = np.zeros(padded_offsets[-1], np.int32)
        tokens[concat_ranges(padded_offsets[:-1], normalized.counts)] = rows[
            normalized.codes
        ]
        starts = np.repeat(padded_offsets[:-1], window_counts) + np.minimum(
            concat_ranges(0, window_counts) * stride,
            np.repeat(last_start, window_counts),
        )
        self.windows = np.lib.stride_tricks.sliding_window_view(tokens, window)[starts]
        self.offsets = sizes_to_offsets(window_counts)

    def vectors(self) -> np.ndarray:
        """Return each row's word embedding concatenated with the tanh of its summed n-gram embeddings."""
        gram_sums = _sum_by_group(
            self._weights["grams"][self._gram_ids], self._gram_rows, len(self._word_ids)
        )
        return np.hstack([self._weights["words"][self._word_ids], np.tanh(gram_sums)])

    def gradients(
        self, vectors: np.ndarray, windows: np.ndarray, grad_inputs: np.ndarray
    ) -> Weights:
        """Backpropagate the input gradients of these windows to the word and n-gram embeddings."""
        grad_vectors = _sum_by_group(
            grad_inputs.mT.reshape(windows.size, -1), windows.T.ravel(), len(vectors)
        )
        grad_words, grad_pooled = np.split(grad_vectors, 2, axis=1)
        grad_gram_sums = grad_pooled * (1 - np.split(vectors, 2, axis=1)[1] ** 2)
        return {
            "words": _sum_by_group(
                grad_words, self._word_ids, len(self._weights["words"])
            ),
            "grams": _sum_by_group(
                grad_gram_sums[self._gram_rows],
                self._gram_ids,
                len(self._weights["grams"]),
            ),
        }


def _sum_by_group(rows: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, column, n_groups) for column in rows.T], axis=1
    ).astype(rows.dtype)


def _gather_windows(vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(vectors.take(windows.T, axis=0).mT)
