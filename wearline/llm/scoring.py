"""Language-model scores by logistic mixing of hashed-context bit predictors.

A text is coded as words, each ended by a blank, and a final lone blank. Every word takes one or two
steps of binary decisions:

* Echo. Where the one or two words before stood earlier in the same text, the word that followed them
  there is proposed, and one bit tells whether it comes again. Its chance is mixed from what the text
  has shown so far, with weights that are corrected while the text is read.
* Spelling. Any other word is spelled bit by bit. Predictors count how often the bit was 1 after the
  last one, two or three bytes, hashed into a small table, and after the whole word so far. Their
  log-odds are added with weights that a gate picks by the bit's place and by how much the longest
  contexts have seen. These weights are learned online over all words of the training texts.

Word frequencies differ between kinds of text, such as languages. The kinds are named for training
rows only. For each stretch of a text all kinds are weighed by how well they explain its spelled
words, together with the plain model, which keeps this a probability and needs no label.

What was counted over the corpus is a table of all its words, which grows with it and stays
partitioned in the order of their letters: words with a common beginning stand together, so the
counts of whole beginnings are sums over neighbours. A word's spelling depends on the word alone, so
each distinct word is scored once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.staging import small_side, staged
from wearline.llm.words import buffers, mix, portions, word_hashes, word_texts

# First slot of the contexts of one, two and three bytes, and the slots of all.
SLOTS, ALL_SLOTS = (0, 256, 256 + 4096), 256 + 2 * 4096
PREDICTORS = len(SLOTS) + 1
STEP_WORDS, RATE, LEAN = 4096, 0.3, 0.2
FREQUENT_WORDS = 1 << 18
# Kinds of text told apart at most, the plain model's share, and the words weighed together.
KINDS, PLAIN, STRETCH = 8, 0.1, 256
END, PART = 32, 64
# Distinct words, and their bytes, that are scored together.
GROUP_WORDS, GROUP_BYTES = 150_000, 4 << 20
# Chance that a proposed word comes again before the text has shown any, the proposals this counts
# for, the proposals read between two corrections of the weights, and the size of a correction.
ECHO_CHANCE, ECHO_TRIES, ECHO_STEP, ECHO_RATE = 0.05, 2.0, 32, 0.3
DEPTH = np.arange(8)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def byte_places(words: pa.Array):
    """For every byte place: rows that have it, their words, whether they begin them, the last three bytes, and the byte.

    A word and its closing blank are read in rows of PART bytes.
    """
    data, at = buffers(words)
    data = np.append(data, np.uint8(END))
    parts = -(-(np.diff(at) + 1) // PART)
    word = np.repeat(np.arange(len(parts)), parts)
    number = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    start, stop = at[:-1][word] + number * PART, at[1:][word]
    past, alive = np.zeros(len(word), np.int64), np.arange(len(word))
    for place in range(PART):
        alive = alive[start[alive] + place <= stop[alive]]
        if not len(alive):
            return
        where = start[alive] + place
        byte = np.where(where == stop[alive], END, data[where]).astype(np.int64)
        yield place, word[alive], number[alive] == 0, past[alive], byte
        past[alive] = (past[alive] << 8 | byte) & 0xFFFFFF


def short_slots(past: np.ndarray) -> list[np.ndarray]:
    """Slots of the last one, two and three bytes."""
    hashed = [(mix((past & most).astype(np.uint64) * _ODD) & np.uint64(4095)).astype(np.int64) for most in (0xFFFF, 0xFFFFFF)]
    return [past & 255, SLOTS[1] + hashed[0], SLOTS[2] + hashed[1]]


def _short_counts(batches):
    """How often each byte followed each slot in a task's words."""
    total = np.zeros(ALL_SLOTS * 256, np.int64)
    for batch in portions(batches, 0, 1 << 20):
        times = batch.column(1).to_numpy()
        for _, word, _, past, byte in byte_places(batch.column(0)):
            for slot in short_slots(past):
                np.add.at(total, slot * 256 + byte, times[word])
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["_slot", "_times"])


def short_table(places: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Counts of every slot's bit paths: path ``1 << k | b`` stands for the first k bits b of a byte."""
    table = np.zeros((ALL_SLOTS, 512))
    table[places >> 8, 256 + (places & 255)] = times
    for k in range(7, -1, -1):
        table[:, 1 << k : 2 << k] = table[:, 2 << k : 4 << k : 2] + table[:, (2 << k) + 1 : 4 << k : 2]
    return table


def beginnings(words: pa.Array, counts: np.ndarray, of: int) -> np.ndarray:
    """Summed counts of the sorted ``words`` that share the first 0, 1, 2... bits of word ``of``."""
    totals, same = [counts.sum()], np.ones(len(words), bool)
    for _, word, first, _, byte in byte_places(words):
        mine = np.flatnonzero(first & (word == of))
        if not len(mine):
            break
        near = first & same[word]
        word, byte, own = word[near], byte[near], byte[mine[0]]
        for k in range(1, 9):
            totals.append(counts[word[byte >> (8 - k) == own >> (8 - k)]].sum())
        same[:] = False
        same[word[byte == own]] = True
    return np.array(totals, np.int64)


def _group_edges(words: pa.Table) -> pa.Table:
    """Counts of the beginnings of a group's first and last word, which other groups may share."""
    from hashlib import blake2b

    words = words.sort_by("_sorted").combine_chunks()
    column, counts = words["_word"].combine_chunks(), words["_count"].to_numpy()
    rows, seen = [], set()
    for side, of in enumerate((0, len(words) - 1)):
        code = column[of].as_py() + b" "
        for bits, total in enumerate(beginnings(column, counts, of).tolist()):
            start = int.from_bytes(code[: -(-bits // 8)]) >> -bits % 8
            node = int.from_bytes(blake2b(b"%d %d" % (bits, start), digest_size=8).digest(), signed=True)
            if node not in seen:
                seen.add(node)
                rows.append((words["_group"][0].as_py(), side, bits, node, total))
    return pa.table([pa.array(c, pa.int64()) for c in zip(*rows)], names=["_group", "_side", "_bits", "_node", "_here"])


def predictions(words: pa.Array, counts: np.ndarray, beyond: np.ndarray, short: np.ndarray, without: int = 0):
    """(words, log-odds of the true bit by each predictor, gates) of all bits, one byte place at a time.

    ``words`` are sorted; ``beyond`` has what other groups add to the beginnings of the first and the
    last one. ``without`` takes a word's own occurrences out of the counts.
    """
    run = np.zeros(len(words), np.int64)
    for place, word, first, past, byte in byte_places(words):
        path = (1 << DEPTH + 1) | byte[:, None] >> 7 - DEPTH
        pairs = [(short[slot[:, None], path], short[slot[:, None], path ^ 1]) for slot in short_slots(past)]
        totals = np.zeros((len(word), 9))
        begun = np.flatnonzero(first)
        if len(begun):
            mine, bytes_ = word[begun], byte[begun]
            for k in range(9):
                node = run[mine] << 8 | bytes_ >> (8 - k)
                starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
                sums = np.add.reduceat(counts[mine], starts)
                if mine[0] == 0:
                    sums[0] += beyond[0, place * 8 + k]
                if mine[-1] == len(words) - 1 and not (mine[0] == 0 and len(sums) == 1):
                    sums[-1] += beyond[1, place * 8 + k]
                which = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(node))))
                totals[begun, k] = sums[which]
            run[mine] = which
        pairs.append((totals[:, 1:], totals[:, :-1] - totals[:, 1:]))
        yes = no = 0.5
        odds, sums = [], []
        for taken, other in pairs:
            taken = np.maximum(taken - without, 0)
            sums.append(taken + other)
            yes, no = (np.maximum((n + LEAN * chance) / (sums[-1] + LEAN), 1e-12) for n, chance in ((taken, yes), (other, no)))
            odds.append(np.log(yes / no))
        longest, next_ = (sum((n >= least).astype(np.int64) for least in (0.5, 3, 30)) for n in (sums[-1], sums[-2]))
        yield word, np.stack(odds, 2), (DEPTH * 4 + longest) * 4 + next_


def learned_weights(bits, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights after one pass over ``bits``, each step correcting the errors just made, and what every gate has read."""
    weights, read = np.zeros((8 * 16, PREDICTORS)), np.zeros(8 * 16)
    weights[:, -1] = 1
    rng = np.random.default_rng(1)
    for word, odds, gate in bits:
        order = rng.permutation(len(word))
        for a in range(0, len(word), STEP_WORDS):
            part = order[a : a + STEP_WORDS]
            g, o, times = gate[part].ravel(), odds[part].reshape(-1, PREDICTORS), np.repeat(counts[word[part]].astype(float), 8)
            error = times / (1 + np.exp(np.clip((o * weights[g]).sum(1), -30, 30)))
            total = np.bincount(g, times, len(weights))
            step = np.stack([np.bincount(g, error * o[:, k], len(weights)) for k in range(PREDICTORS)], 1)
            weights += RATE * step / np.maximum(total, 32)[:, None] / np.sqrt(1 + read / 1e5)[:, None]
            read += total
    return weights, read


def spelled(bits, weights: np.ndarray, n: int) -> np.ndarray:
    """log10 probabilities of ``n`` words, spelled bit by bit."""
    out = np.zeros(n)
    for word, odds, gate in bits:
        mixed = np.einsum("ijk,ijk->ij", odds, weights[gate])
        np.subtract.at(out, word, np.logaddexp(0, -mixed).sum(1))
    return out / np.log(10)


def _earlier(keys: np.ndarray) -> np.ndarray:
    """For every place the last one before it with the same key, or -1."""
    order = np.argsort(keys, kind="stable")
    out = np.full(len(keys), -1)
    same = keys[order[1:]] == keys[order[:-1]]
    out[order[1:][same]] = order[:-1][same]
    return out


def _shown(keys: np.ndarray, hit: np.ndarray) -> np.ndarray:
    """Log-odds of a hit from the hits and tries of the same key before each place."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(keys)))
    before = np.cumsum(hit[order]) - hit[order]
    hits, tries = np.zeros(len(keys)), np.zeros(len(keys))
    hits[order] = before - np.repeat(before[first], sizes)
    tries[order] = np.arange(len(keys)) - np.repeat(first, sizes)
    chance = (hits + ECHO_CHANCE * ECHO_TRIES) / (tries + ECHO_TRIES)
    return np.log(chance / (1 - chance))


def echoes(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which words come as proposed, log10 of what the proposals' bits cost each text).

    ``words`` are the hashes of all words of some texts, ``at`` the n + 1 offsets of the texts. The
    end of a text is a word of its own that no proposal names.
    """
    n = len(at) - 1
    ended = np.insert(words, at[1:], np.uint64(0))
    text = np.repeat(np.arange(n), np.diff(at) + 1)
    place = np.arange(len(ended)) - (at[:-1] + np.arange(n))[text]
    one = np.where(place > 0, np.roll(ended, 1), np.uint64(0))
    two = np.where(place > 1, np.roll(ended, 2), np.uint64(1))
    own = mix(text.astype(np.uint64) + np.uint64(1))
    short = mix(one * _ODD + own)
    long_ = mix(short + two)
    by_one, by_two = _earlier(short), _earlier(long_)
    source = np.where(by_two >= 0, by_two, by_one)
    tried = np.flatnonzero(source >= 0)
    hit = np.zeros(len(ended), bool)
    hit[tried] = ended[source[tried]] == ended[tried]
    # Words in a row that came as proposed just before, told apart up to 7.
    missed = np.maximum.accumulate(np.where(hit, -1, np.arange(len(ended)))) if len(ended) else source
    streak = np.minimum(7, np.where(place > 0, np.arange(len(ended)) - 1 - np.roll(missed, 1), 0))[tried]
    wide, owner, came = (by_two >= 0)[tried], text[tried], hit[tried]
    gate = streak * 2 + wide
    odds = np.stack([_shown(owner * 16 + gate, came), _shown(np.where(wide, long_[tried], short[tried]), came), _shown(owner, came)], 1)
    weights = np.full((n, 3), 1 / 3) + [0.4, 0, 0]
    cost = np.zeros(n)
    number = np.arange(len(tried)) - np.searchsorted(owner, owner)
    step = number // ECHO_STEP
    order = np.argsort(step, kind="stable")
    bounds = np.searchsorted(step[order], np.arange((int(step.max()) if len(step) else -1) + 2))
    sign = np.where(came, 1.0, -1.0)
    for a, b in zip(bounds[:-1], bounds[1:]):
        part = order[a:b]
        mine, signed = owner[part], odds[part] * sign[part][:, None]
        mixed = np.clip((signed * weights[mine]).sum(1), -30, 30)
        first = np.flatnonzero(np.append(True, mine[1:] != mine[:-1]))
        cost[mine[first]] -= np.add.reduceat(np.logaddexp(0, -mixed), first)
        error = signed / (1 + np.exp(mixed))[:, None]
        weights[mine[first]] += ECHO_RATE / ECHO_STEP * np.add.reduceat(error, first)
    return np.delete(hit, at[1:] + np.arange(n)), cost / np.log(10)


def _vocabulary(batches):
    """Words of a task's texts with their counts, by kind of text; KINDS + 1 stands for held-out texts."""
    for batch in portions(batches, 0, 12 << 20):
        if batch.num_rows:
            keys, words, _, back, at = word_texts(batch.column(0))
            kind = np.repeat(batch.column(1).to_numpy(), np.diff(at))
            pair, times = np.unique(back * (KINDS + 2) + kind, return_counts=True)
            word = pair // (KINDS + 2)
            columns = [pa.array(keys.view(np.int64)[word]), words.take(pa.array(word)), pa.array(pair % (KINDS + 2)), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["_key", "_word", "_kind", "_times"])


def _kind_odds(counts, totals: np.ndarray, log10=np.log10) -> list:
    """log10 of how much likelier a word is in each kind, from its counts by kind: arrays or Spark columns."""
    shares, seen = _shares(totals), sum(counts[1:], counts[0])
    return [log10((n + 0.5 * share) / (seen + 0.5) / share) for n, share in zip(counts, shares)]


def _shares(totals: np.ndarray) -> list[float]:
    return ((totals + 1.0) / (totals.sum() + len(totals))).tolist()


def _stretches(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, number in the text, first word) of every run of STRETCH words."""
    parts = -(-np.diff(at) // STRETCH)
    row = np.repeat(np.arange(len(parts)), parts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
    return row, number, at[row] + number * STRETCH


def _gain(odds: list[Column], totals: np.ndarray) -> Column:
    """log10 of what weighing the kinds and the plain model adds to a stretch, from its summed odds."""
    terms = [F.lit(float(np.log10(PLAIN))), *(o + float(np.log10((1 - PLAIN) * share)) for o, share in zip(odds, _shares(totals)))]
    most = F.greatest(*terms)
    return most + F.log10(sum((F.pow(F.lit(10.0), t - most) for t in terms[1:]), F.pow(F.lit(10.0), terms[0] - most)))


def _beyond(edges: pa.Table) -> np.ndarray:
    """What other groups add to the beginnings of a group's first and last word."""
    beyond = np.zeros((2, 8 * PART + 9), np.int64)
    beyond[edges["_side"].to_numpy(), edges["_bits"].to_numpy()] = edges["_beyond"].to_numpy()
    return beyond


def spelled_words(vocabulary: DataFrame) -> DataFrame:
    """``vocabulary`` with the column _spelled, log10 of each word's probability, in place of _word.

    Words are dealt in the order of their letters. Only beginnings of a group's first and last word
    can occur in other groups; their counts are summed over the groups and sent back.
    """
    spark = vocabulary.sparkSession
    rows, size = vocabulary.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("_word")), F.lit(0))).first()
    groups = max(1, -(-rows // GROUP_WORDS), -(-size // GROUP_BYTES))
    ordered = vocabulary.withColumn("_sorted", F.concat("_word", F.lit(b" "))).repartitionByRange(groups, "_sorted")
    kept = [c for c in vocabulary.columns if c != "_word"]
    words = staged(ordered.withColumn("_group", F.spark_partition_id().cast("long")), "lm-ordered")
    known = words.filter("_count > 0").select("_word", "_count").mapInArrow(_short_counts, "_slot long, _times long")
    found = known.groupBy("_slot").agg(F.sum("_times").alias("_times")).toPandas()
    short = spark.sparkContext.broadcast(short_table(found["_slot"].to_numpy(np.int64), found["_times"].to_numpy(np.int64)))

    counted = words.select("_group", "_sorted", "_word", "_count").groupBy("_group")
    edges = staged(counted.applyInArrow(_group_edges, "_group long, _side long, _bits long, _node long, _here long"), "lm-edges")
    everywhere = edges.groupBy("_node").agg(F.sum("_here").alias("_all"))
    beyond = edges.join(everywhere, "_node").select("_group", "_side", "_bits", (F.col("_all") - F.col("_here")).alias("_beyond")).groupBy("_group")

    def bits(group: pa.Table, edges: pa.Table, without: int):
        group = group.sort_by("_sorted").combine_chunks()
        counts = group["_count"].to_numpy()
        return group, counts, predictions(group["_word"].combine_chunks(), counts, _beyond(edges), short.value, without)

    def learn(group: pa.Table, edges: pa.Table) -> pa.Table:
        _, counts, found = bits(group, edges, 1)
        weights, read = learned_weights(found, counts)
        at = np.arange(weights.size)
        return pa.table({"_at": at, "_sum": (weights * read[:, None]).ravel(), "_read": np.repeat(read, PREDICTORS)})

    learned = counted.cogroup(beyond).applyInArrow(learn, "_at long, _sum double, _read double")
    weights = np.zeros((8 * 16, PREDICTORS))
    weights[:, -1] = 1
    for r in learned.groupBy("_at").agg(F.sum("_sum").alias("_sum"), F.sum("_read").alias("_read")).filter("_read > 0").collect():
        weights.ravel()[r["_at"]] = r["_sum"] / r["_read"]

    def score(group: pa.Table, edges: pa.Table) -> pa.Table:
        group, _, found = bits(group, edges, 0)
        return group.select(kept).append_column("_spelled", pa.array(spelled(found, weights, len(group))))

    schema = ", ".join(f"{c} long" for c in kept) + ", _spelled double"
    return staged(words.groupBy("_group").cogroup(beyond).applyInArrow(score, schema), "lm-words")


def score_documents(docs: DataFrame, held_out: Column, kind: str = "lang") -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte of every row.

    Learns from the rows that ``held_out`` does not name. ``base_score`` is the unigram score of the
    tokens, words and one end, with a tenth added to every count; ``score`` is that of the mixing
    model for the same tokens. Both are log10 probabilities of the whole text; null is empty.
    ``bits_per_byte`` is the length of the text's code under the model, over its bytes and one for its
    end. The column ``kind`` names the kinds of training texts; it is not read of held-out rows.

    Counts cover every training token. The quarter million most frequent words go to every task;
    the others, with their counts by kind, are looked up by a join, added up per stretch and word
    before the shuffle.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), text.alias("_data"), F.col(kind).alias("_kind"))
    training = rows.filter(~F.col("held_out"))
    common = docs.filter(~held_out).groupBy(kind).count().orderBy(F.desc("count"), kind).limit(KINDS).collect()
    number = F.lit(KINDS)
    for k, r in enumerate(common):
        number = F.when(F.col("_kind").eqNullSafe(F.lit(r[0])), k).otherwise(number)
    by_kind = [F.sum(F.when(F.col("_kind") == k, F.col("_times")).otherwise(0)).alias(f"_k{k}") for k in range(KINDS + 1)]
    vocabulary = staged(
        rows.select("_data", F.when(F.col("held_out"), KINDS + 1).otherwise(number).cast("long").alias("_kind"))
        .mapInArrow(_vocabulary, "_key long, _word binary, _kind long, _times long")
        .groupBy("_key", "_word").agg(F.sum(F.when(F.col("_kind") <= KINDS, F.col("_times")).otherwise(0)).alias("_count"), *by_kind),
        "lm-vocabulary",
    )
    words, distinct = vocabulary.agg(F.coalesce(F.sum("_count"), F.lit(0)), F.count_if(F.col("_count") > 0)).first()
    ends = training.count()
    tokens, kinds = words + ends, distinct + (ends > 0)

    names = [f"_k{k}" for k in range(KINDS + 1)]
    totals = np.array(vocabulary.agg(*(F.coalesce(F.sum(k), F.lit(0)) for k in names)).first(), np.float64)
    # The end of a text is spelled as a word without letters; no word has its key.
    end_word = docs.sparkSession.range(1).select(F.lit(0).cast("long").alias("_key"), F.lit("").cast("binary").alias("_word"), F.lit(ends).cast("long").alias("_count"), *(F.lit(0).cast("long").alias(k) for k in names))
    vocabulary = spelled_words(vocabulary.unionByName(end_word))
    closing = vocabulary.filter("_key = 0").first()["_spelled"]

    by_count = sorted(((r["_count"], r["n"]) for r in vocabulary.filter("_count > 0").groupBy("_count").agg(F.count(F.lit(1)).alias("n")).collect()), reverse=True)
    least, room = 1 << 62, FREQUENT_WORDS
    for count, n in by_count:
        if n > room:
            break
        least, room = count, room - n
    frequent = vocabulary.filter(F.col("_count") >= least).toPandas()
    keys = frequent["_key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    odds = np.stack(_kind_odds([frequent[k].to_numpy(np.float64)[order] for k in names], totals), axis=1)
    known_words = (keys[order], frequent["_count"].to_numpy(np.int64)[order], frequent["_spelled"].to_numpy(np.float64)[order], odds.astype(np.float32))
    shared = docs.sparkSession.sparkContext.broadcast(known_words)
    below = tokens + 0.1 * (kinds + 1)

    sums = ["_more", "_rest", "_spelled", *names]
    fields = ["_row", "doc_id", "held_out", "n_tokens", "_bytes", "_stretch", *sums, "_key", "_times", "_left", "_echoed"]

    def read(batches):
        import uuid

        known, times, spellings, odds = shared.value

        def table(n: int, **columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name]) if f.name in columns else pa.nulls(n, f.type) for f in layout], schema=layout)

        kinds = {"doc_id": pa.int64(), "held_out": pa.bool_()} | dict.fromkeys([*sums, "_echoed"], pa.float64())
        layout = pa.schema([(f, kinds.get(f, pa.int64())) for f in fields])
        for batch in portions(batches, 2):
            n = len(batch)
            hashes, at = word_hashes(batch.column(2))
            echoed, cost = echoes(hashes, at)
            distinct_keys, back = np.unique(hashes, return_inverse=True)
            place = np.minimum(np.searchsorted(known, distinct_keys), max(0, len(known) - 1))
            found = known[place] == distinct_keys if len(known) else np.zeros(len(distinct_keys), bool)
            facts = np.zeros((len(distinct_keys), len(sums)))
            facts[found, 0] = 1
            facts[found, 1] = np.log10((times[place[found]] + 0.1) / below)
            facts[found, 2], facts[found, 3:] = spellings[place[found]], odds[place[found]]
            ids = (uuid.uuid4().int >> 66 & ~0xFFFFFFFF) + np.arange(n)
            yield table(n, _row=ids, doc_id=batch.column(0), held_out=batch.column(1), n_tokens=np.diff(at) + 1, _bytes=pc.binary_length(batch.column(2)).cast(pa.int64()), _echoed=cost)
            row, number, starts = _stretches(at)
            if not len(row):
                continue
            added = {c: np.add.reduceat(facts[back, k] if k < 2 else np.where(echoed, 0, facts[back, k]), starts) for k, c in enumerate(sums)}
            yield table(len(row), _row=ids[row], _stretch=number, **added)
            rare = np.flatnonzero(~found[back])
            owner = np.searchsorted(starts, rare, side="right") - 1
            pair, which, count = np.unique(owner.astype(np.int64) << 32 | back[rare], return_inverse=True, return_counts=True)
            left = np.bincount(which, ~echoed[rare], len(pair)).astype(np.int64)
            owner = pair >> 32
            yield table(len(pair), _row=ids[row[owner]], _stretch=number[owner], _key=distinct_keys[pair & 0xFFFFFFFF].view(np.int64), _times=count, _left=left)

    kinds_of = dict.fromkeys([*sums, "_echoed"], "double") | {"held_out": "boolean"}
    scored = staged(rows.drop("_kind").mapInArrow(read, ", ".join(f"{f} {kinds_of.get(f, 'long')}" for f in fields)), "lm-scored")
    counted = [F.coalesce(F.col(k), F.lit(0)) for k in ("_count", *names)]
    each = [(counted[0] > 0).cast("double"), F.log10((counted[0] + 0.1) / F.lit(below)), F.col("_spelled"), *_kind_odds(counted[1:], totals, F.log10)]
    others = (
        scored.filter("_times is not null").select("_row", "_stretch", "_key", "_times", "_left")
        .join(small_side(vocabulary.filter(F.col("_count") < least).select("_key", "_count", "_spelled", *names), 104), "_key", "left")
        .select("_row", "_stretch", *((F.col("_left" if k > 1 else "_times") * e).alias(c) for k, (c, e) in enumerate(zip(sums, each))))
    )
    stretches = (
        scored.filter("_stretch is not null and _times is null").select("_row", "_stretch", *sums).unionByName(others)
        .groupBy("_row", "_stretch").agg(*(F.sum(c).alias(c) for c in sums))
        .groupBy("_row").agg(F.sum("_more").alias("_more"), F.sum("_rest").alias("_rest"), F.sum(F.col("_spelled") + _gain([F.col(k) for k in names], totals)).alias("_score"))
    )
    end = F.log10(F.lit((ends + 0.1) / below))
    score = F.coalesce(F.col("_score"), F.lit(0.0)) + F.col("_echoed") + closing
    return scored.filter("_stretch is null").drop(*sums).join(stretches, "_row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.coalesce(F.round("_more").cast("long"), F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.coalesce("_rest", F.lit(0.0)) + end).alias("base_score"),
        score.alias("score"),
        (score * float(-np.log2(10)) / (F.col("_bytes") + 1)).alias("bits_per_byte"),
    )
