"""Text likelihood under a word model: smoothed counts, and a recurrent network.

Word counts come from all training documents. The network is a gated recurrent
unit in numpy. Its output is factored: first the class of the next word, then
the word within its class. Words outside its vocabulary share one class, in
which the counts decide. Documents are scored side by side, window by window;
each carries its state along, so a document is scored as one sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.llm.common import fold, paired, pieces, read_documents, saved, texts

UNITS = 16
CLASS_WORDS = 45
WINDOW = 32
# This byte is in no UTF-8 text, so as a word it stands for the end of a document.
END = b"\xff"
IN_WORDS = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def word_names(data: bytes) -> np.ndarray:
    """Signed 64-bit names of the words in UTF-8 text, in order.

    Only A-Z are lower-cased, and only ASCII white space separates words. They
    are read eight bytes at a time, all words at once.
    """
    data = data.lower() + b" " * 8
    inside = np.frombuffer(b"\0" + data.translate(IN_WORDS), dtype=np.int8)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    names = paired(lengths.astype(np.uint64), eights[starts] & FIRST_BYTES[np.minimum(lengths, 8)])
    for at in range(8, 64, 8):
        more = np.flatnonzero(lengths > at)
        names[more] = paired(names[more], eights[starts[more] + at] & FIRST_BYTES[np.minimum(lengths[more] - at, 8)])
    for i in np.flatnonzero(lengths > 64).tolist():
        names[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return names.view(np.int64)


def word_name(word: bytes) -> int:
    """The name of one word; the empty one is the end of a document."""
    return int(word_names(word or END)[0])


def word_blocks(texts: Iterable[str | None], size: int = 1 << 17) -> Iterator[np.ndarray]:
    """Names of the words of all texts, an end after each text, in blocks of about ``size`` characters."""
    parts, held = [], 0
    for text in texts:
        for part in pieces(text or "", size):
            parts.append(part.encode("utf-8", "surrogatepass"))
            held += len(part)
            if held >= size:
                yield word_names(b" ".join(parts))
                parts, held = [], 0
        parts.append(END)
        held += 1
    yield word_names(b" ".join(parts))


def tokens_by_text(texts: Iterable[str | None], values: Callable[[np.ndarray], np.ndarray]) -> Iterator[np.ndarray]:
    """For each text, the values that ``values`` gives to the names of its words and of its end."""
    end, open_text = word_name(b""), []
    for names in word_blocks(texts):
        found, start = values(names), 0
        for stop in (np.flatnonzero(names == end) + 1).tolist():
            yield np.concatenate([*open_text, found[start:stop]])
            start, open_text = stop, []
        open_text.append(found[start:])


def tokens(text: str | None, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Values of one text's words and of its end."""
    return next(tokens_by_text([text], values))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs: (name, n), summed within tasks first."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> pd.DataFrame:
            names, n = np.unique(np.concatenate(held), return_counts=True)
            return pd.DataFrame({"name": names, "n": n})

        held, size = [], 0
        for names in word_blocks(text for batch in batches for text in batch["text"]):
            held.append(names)
            size += len(names)
            if size > 4_000_000:
                yield rows()
                held, size = [], 0
        if held:
            yield rows()

    return docs.select("text").mapInPandas(counted, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))


def joined(documents: Iterator[np.ndarray], start: int, block: int) -> Iterator[np.ndarray]:
    """Documents one after the other, each behind ``start``, in blocks of at least ``block`` words and a last one."""
    parts, size = [], 0
    for ids in documents:
        parts += [[start], ids]
        size += len(ids) + 1
        if size >= block:
            yield np.concatenate(parts)
            parts, size = [], 0
    if parts:
        yield np.concatenate(parts)


@dataclass
class Network:
    """Weights for ``size`` words, ordered by count; the next id is any other word."""

    size: int
    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, counts: np.ndarray, others: int) -> Network:
        """Small random weights around the plain word shares."""
        rng = np.random.default_rng(13)
        size, classes = len(counts), -(-len(counts) // CLASS_WORDS)
        padded = np.zeros(classes * CLASS_WORDS)
        padded[:size] = counts
        padded = padded.reshape(classes, CLASS_WORDS)
        spread = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        with np.errstate(divide="ignore"):
            word_bias = np.where(padded > 0, np.log(padded / np.maximum(padded.sum(axis=1, keepdims=True), 1)), -1e9)
        class_bias = np.log(np.append(padded.sum(axis=1), others) + 0.5)
        return cls(
            size,
            {
                # Inputs: the words, any other word, and the start of a document.
                "input": spread(size + 2, 3 * UNITS),
                "state": spread(UNITS, 3 * UNITS),
                "classes": spread(UNITS, classes + 1) * 0,
                "class_bias": (class_bias - np.logaddexp.reduce(class_bias)).astype(np.float32),
                "words": spread(classes, UNITS, CLASS_WORDS) * 0,
                "word_bias": word_bias.astype(np.float32),
            },
        )

    def step(self, state: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state after reading one word in each lane, and its parts.

        Arrays are stored unit by unit, as all lanes of a unit are computed at once.
        """
        given = np.ascontiguousarray(self.weights["input"].take(ids, axis=0).T)
        own = self.weights["state"].T @ state.T
        # The logistic function, written with tanh.
        gates = given[: 2 * UNITS] + own[: 2 * UNITS]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        keep, reset, own = gates[:UNITS], gates[UNITS:], own[2 * UNITS :]
        new = reset * own
        new += given[2 * UNITS :]
        np.tanh(new, out=new)
        after = state.T - new
        after *= keep
        after += new
        return after.T, keep.T, reset.T, new.T, own.T

    def log_shares(self, states: np.ndarray, targets: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target; with ``slopes``, adds gradients of the loss.

        Where the target is the start of a document, both are 0.
        """
        w = self.weights
        n_classes = len(w["words"])
        classes = np.where(targets < self.size, targets // CLASS_WORDS, n_classes + (targets > self.size))
        classes = classes.astype(np.min_scalar_type(n_classes + 1))
        order = np.argsort(classes, kind="stable")
        ends = np.searchsorted(classes[order], np.arange(n_classes + 1, dtype=classes.dtype), side="right").tolist()
        # Words by class, then any other word; starts of documents are left out.
        spans = [(k, slice(a, b)) for k, (a, b) in enumerate(zip([0, *ends], ends[:-1])) if a < b]
        order, inside = order[: ends[-1]], ([0] + ends)[-2]
        # The last column of the states is 1 and meets the bias.
        given = np.ones((len(order), UNITS + 1), dtype=states.dtype)
        given[:, :UNITS] = states.take(order, axis=0)

        def softmax(logits, right, matrix, bias):
            """Log shares of the right columns; ``logits`` become their slopes."""
            # States are within -1 and 1, so small weights cannot overflow.
            if np.abs(matrix).sum(axis=-2).max(initial=0) + np.abs(bias[bias > -1e8]).max(initial=0) > 80:
                logits -= logits.max(axis=1, keepdims=True)
            cells = np.arange(len(right)), right
            out = logits[cells]
            np.exp(logits, out=logits)
            total = logits @ np.ones(logits.shape[1], dtype=logits.dtype)
            if slopes is not None:
                logits /= total[:, None]
                logits[cells] -= 1
            return out - np.log(total)

        by_class = given @ np.vstack([w["classes"], w["class_bias"]])
        logs = softmax(by_class, classes[order], w["classes"], w["class_bias"])
        by_word, of_word = np.empty((inside, CLASS_WORDS), dtype=by_class.dtype), np.concatenate([w["words"], w["word_bias"][:, None]], axis=1)
        for k, rows in spans:
            np.matmul(given[rows], of_word[k], out=by_word[rows])
        logs[:inside] += softmax(by_word, targets[order[:inside]] % CLASS_WORDS, w["words"], w["word_bias"])
        found = np.zeros(len(targets), dtype=logs.dtype)
        found[order] = logs
        if slopes is None:
            return found, None
        slope, flat = given.T @ by_class, by_class @ w["classes"].T
        slopes["classes"], slopes["class_bias"] = slope[:UNITS], slope[UNITS]
        for k, rows in spans:
            slope = given[rows].T @ by_word[rows]
            slopes["words"][k], slopes["word_bias"][k] = slope[:UNITS], slope[UNITS]
            flat[rows] += by_word[rows] @ w["words"][k].T
        back = np.zeros_like(states)
        back[order] = flat
        return found, back

    def learn(self, documents: Iterator[np.ndarray], lanes: int = 256, rate: float = 0.03, block: int = 1_000_000) -> int:
        """One pass of truncated back-propagation over all documents, with Adam.

        Documents are read in blocks of about ``block`` words, so memory does not
        grow with their number. Returns the number of words read.
        """
        w, start = self.weights, self.size + 1
        first, second = ({k: np.zeros_like(x) for k, x in w.items()} for _ in range(2))
        n = words = 0
        for stream in joined(documents, start, block):
            words += len(stream)
            # The start of a document is never a target, so it also fills the last lanes.
            length = -(-len(stream) // (lanes * WINDOW)) * WINDOW
            stream = np.append(stream, np.full(lanes * length + 1 - len(stream), start))
            read, following = stream[:-1].reshape(lanes, length).T, stream[1:].reshape(lanes, length).T
            state = np.zeros((lanes, UNITS), dtype=np.float32)
            for at in range(0, length, WINDOW):
                slopes, state, _ = self.window_slopes(state, read[at : at + WINDOW], following[at : at + WINDOW])
                n += 1
                for k, slope in slopes.items():
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.01 * (slope**2 - second[k])
                    w[k] -= rate * (first[k] / (1 - 0.9**n)) / (np.sqrt(second[k] / (1 - 0.99**n)) + 1e-4)
        return words

    def window_slopes(self, state: np.ndarray, read: np.ndarray, following: np.ndarray) -> tuple[dict, np.ndarray, float]:
        """Gradients of the mean loss over one window, the last state, and the loss.

        The start of a document is read with an empty state, and is never a target.
        """
        w, start, parts = self.weights, self.size + 1, []
        length, lanes = read.shape
        going = (read != start).astype(state.dtype)
        after = np.empty((length, lanes, UNITS), dtype=state.dtype)
        for t in range(length):
            before = (state.T * going[t]).T
            state, *rest = self.step(before, read[t])
            parts.append([x.T for x in (before, *rest)])
            after[t] = state
        slopes = {k: np.zeros_like(x) for k, x in w.items()}
        logs, back = self.log_shares(after.reshape(-1, UNITS), following.ravel(), slopes)
        back = back.reshape(after.shape)
        inner, later = np.empty((3 * UNITS, length, lanes), dtype=after.dtype), 0
        for t in range(length - 1, -1, -1):
            before, keep, reset, new, own = parts[t]
            slope = back[t].T + later
            d_new = slope * (1 - keep) * (1 - new * new)
            own_slope = np.concatenate([slope * (before - new) * keep * (1 - keep), d_new * own * reset * (1 - reset), d_new * reset])
            later = (slope * keep + w["state"] @ own_slope) * going[t]
            slopes["state"] += before @ own_slope.T
            inner[: 2 * UNITS, t], inner[2 * UNITS :, t] = own_slope[: 2 * UNITS], d_new
        order = np.argsort(read.ravel().astype(np.min_scalar_type(start)), kind="stable")
        ids, first = np.unique(read.ravel()[order], return_index=True)
        slopes["input"][ids] = np.add.reduceat(inner.reshape(3 * UNITS, -1).take(order, axis=1, mode="clip"), first, axis=1).T
        count = max(1, np.count_nonzero(following != start))
        for slope in slopes.values():
            slope /= count
        return slopes, state, -float(logs.sum()) / count

    def score(self, documents: Iterator[tuple[object, np.ndarray]], lanes: int = 512) -> Iterator[tuple[object, float]]:
        """Natural log probability of each whole document: (key, value).

        A lane that has finished its document takes the next one, so memory is
        for ``lanes`` documents however many there are.
        """
        start = self.size + 1
        active: list[list] = []
        state = np.zeros((0, UNITS), dtype=np.float32)
        while True:
            fresh = [[key, ids, 0, 0.0] for key, ids in (x for _, x in zip(range(lanes - len(active)), documents))]
            active += fresh
            if not active:
                return
            state = np.concatenate([state, np.zeros((len(fresh), UNITS), dtype=np.float32)])
            targets = np.full((len(active), WINDOW), start)
            read = np.full((len(active), WINDOW), start)
            for i, (_, ids, at, _) in enumerate(active):
                part = ids[at : at + WINDOW]
                targets[i, : len(part)] = part
                read[i, 1 : len(part)] = part[:-1]
                if at:
                    read[i, 0] = ids[at - 1]
            states = np.empty((WINDOW, len(active), UNITS), dtype=np.float32)
            for t in range(WINDOW):
                state = states[t] = self.step(state, read[:, t])[0]
            logs, _ = self.log_shares(states.reshape(-1, UNITS), targets.T.ravel())
            sums = logs.reshape(WINDOW, -1).sum(axis=0, dtype=float)
            going = []
            for i, lane in enumerate(active):
                lane[2] += WINDOW
                lane[3] += float(sums[i])
                if lane[2] >= len(lane[1]):
                    yield lane[0], lane[3]
                else:
                    going.append(i)
            active, state = [active[i] for i in going], state[going]


@dataclass
class WordModel:
    """Counts of the commonest words, totals of all, and the network."""

    names: np.ndarray  # sorted
    counts: np.ndarray
    ranks: np.ndarray  # the place by count, which is the network's id
    train_tokens: int
    distinct: int
    outside_tokens: int  # of words that the network does not know one by one
    outside_distinct: int
    network: Network

    def places(self) -> Callable[[np.ndarray], np.ndarray]:
        """Gives the rank of each common word by its name, -1 for any other."""
        return pd.Index(self.names[np.argsort(self.ranks)]).get_indexer


def fit_words(training: DataFrame, common_words: int = 200_000, network_words: int = 2_000) -> tuple[WordModel, DataFrame]:
    """Count the words of all training documents and train the network on all of them.

    Returns the model and the table of all counts. The commonest
    ``common_words`` go into the model, which bounds its size. The network
    knows ``network_words`` of them.
    """
    counts = saved(word_counts(training), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = counts.orderBy(F.desc("n"), "name").limit(common_words).toPandas()
    names, n = common["name"].to_numpy(dtype=np.int64), common["n"].to_numpy(dtype=np.int64)
    order = np.argsort(names)
    known = min(network_words, len(names))
    inside = int(n[:known].sum())
    network = Network.start(n[:known], total[0] - inside)
    model = WordModel(names[order], n[order], order, total[0], total[1], total[0] - inside, total[1] - known, network)
    if total[0]:
        train_network(model, training)
    return model, counts


def train_network(model: WordModel, training: DataFrame, rounds: int = 4, learner_words: int = 3_000_000) -> None:
    """Train copies of the network side by side, and average them after each round.

    Each document is in one round, and each round has twice the documents of the
    one before, so the copies start the long rounds from a common, trained state.
    A copy learns from about ``learner_words`` words over all rounds, or from one
    partition of the input if that has more. Averages are weighted by words.
    """
    spark, network = training.sparkSession, model.network
    learners = -(-model.train_tokens // learner_words)
    shapes = {k: x.shape for k, x in network.weights.items()}
    turn = F.pmod(F.xxhash64("doc_id", F.lit(23)), F.lit(2**rounds - 1))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, total = 0, 0.0
        for batch in batches:
            for n, weights in zip(batch["words"], batch["weights"]):
                words, total = words + n, total + np.frombuffer(weights)
        if words:
            yield pd.DataFrame({"words": [words], "weights": [total.tobytes()]})

    for k in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def learned(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            model = shared.value
            places, network = model.places(), Network(model.network.size, {k: x.copy() for k, x in model.network.weights.items()})
            words = network.learn(network_ids(x, network.size) for x in tokens_by_text((text for batch in batches for text in batch["text"]), places))
            if words:
                weights = np.concatenate([x.ravel() for x in network.weights.values()]).astype(np.float64) * words
                yield pd.DataFrame({"words": [words], "weights": [weights.tobytes()]})

        part = training.where((turn >= 2**k - 1) & (turn < 2 ** (k + 1) - 1)).select("text").coalesce(learners)
        copies = saved(part.mapInPandas(learned, "words long, weights binary"), "network-copies")
        # Sums of sums: at most 16 copies reach the driver, however many there are.
        sums = copies.repartition(16).mapInPandas(summed, copies.schema).collect()
        if sums:
            mean = sum(np.frombuffer(r.weights) for r in sums) / sum(r.words for r in sums)
            ends = np.cumsum([int(np.prod(x)) for x in shapes.values()])
            found = zip(shapes.items(), np.split(mean, ends[:-1]))
            network.weights = {k: x.reshape(shape).astype(np.float32) for (k, shape), x in found}
        shared.unpersist()


def network_ids(places: np.ndarray, known: int) -> np.ndarray:
    return np.where((places >= 0) & (places < known), places, known)


def score_texts(docs: DataFrame, model: WordModel, counts: DataFrame) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` is the sum of log10((c + 1) / (N + V + 1)) over the tokens,
    with c the token's count, N all and V the distinct training tokens.
    ``score`` is the network's log10 probability of the whole text. A null or
    empty text is an end token alone. Words too rare for the model look up
    their counts in ``counts`` by a join. Rows that repeat a doc_id need equal
    texts.
    """
    kind, end = dict(docs.dtypes)["doc_id"], word_name(b"")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = shared.value.places()
        for batch in batches:
            texts, ids, at = batch["text"], batch["doc_id"].to_numpy(), 0
            for names in word_blocks(texts):
                ends = names == end
                owner = at + np.cumsum(ends) - ends
                at += int(ends.sum())
                rare = places(names) < 0
                yield pd.DataFrame({"doc_id": ids[owner[rare]], "name": names[rare]})

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        places = model.places()
        by_rank = np.empty(len(model.names) + 1)
        by_rank[model.ranks] = np.log10(model.counts + 1.0)
        by_rank[-1] = 0
        known = model.network.size

        def documents() -> Iterator[tuple]:
            for batch in batches:
                # Long texts first, so that few lanes are left at the end.
                batch = batch.iloc[np.argsort(-batch["text"].str.len().fillna(0).to_numpy(), kind="stable")]
                for doc_id, found in zip(batch["doc_id"], tokens_by_text(batch["text"], places)):
                    ids = network_ids(found, known)
                    logs = by_rank[found]
                    key = (doc_id, len(found), int((found >= 0).sum()), logs.sum(), logs[ids == known].sum(), int((ids == known).sum()))
                    yield key, ids.astype(np.int32)

        rows = []
        for key, value in model.network.score(documents()):
            rows.append((*key, value / np.log(10)))
            if len(rows) == 10_000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "n_tokens", "n_common", "logs", "outside_logs", "n_outside", "network"]
    rows = texts(docs)
    looked_up = rows.mapInPandas(rare, f"doc_id {kind}, name long").groupBy("doc_id", "name").agg(F.count(F.lit(1)).alias("times"))
    looked_up = looked_up.join(counts, "name", "left").groupBy("doc_id").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_rare"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("rare_logs"),
    )
    found = rows.mapInPandas(
        scored, f"doc_id {kind}, n_tokens long, n_common long, logs double, outside_logs double, n_outside long, network double"
    ).join(looked_up, "doc_id", "left")
    # Rare words were counted over all rows of an id; rows that repeat it have equal texts.
    repeats = F.count(F.lit(1)).over(Window.partitionBy("doc_id"))
    found = found.withColumns({"n_rare": (F.col("n_rare") / repeats).cast("long"), "rare_logs": F.col("rare_logs") / repeats})
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    per_token = float(np.log10(model.train_tokens + model.distinct + 1))
    per_outside = float(np.log10(model.outside_tokens + model.outside_distinct + 1))
    return found.select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("network") + F.col("outside_logs") + rare_logs - F.col("n_outside") * per_outside).alias("score"),
    )


def held_out_fold(folds: int = 7, held: int = 2) -> Column:
    return fold("doc_id", folds) == held


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six of seven folds."""
    docs = texts(read_documents(spark, data_dir))
    model, counts = fit_words(docs.where(~held_out_fold()))
    found = score_texts(docs, model, counts)
    return found.select("doc_id", held_out_fold().alias("held_out"), *found.columns[1:])
