import random
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache, partial
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from cardmill.llm import line_blocks, lines, stars
from cardmill.llm.corpus import normalized_words, workspace
from cardmill.plans import joins
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus,
    edit_distance,
    replace_words,
    generate_text,
    connected_components,
)
from tests.support import make_df, collect_sorted_rows


def sharing_a_rare_word(split, share):
    """Pairs among which are all similar ones: their rarest words cannot all have been edited."""
    frequency = Counter(word for words in split.values() for word in words)
    holders, first = defaultdict(list), {}
    for place, words in split.items():
        if first.setdefault(words, place) != place:
            yield first[words], place
            continue
        rarest = sorted(words, key=lambda word: (frequency[word], word))
        rarest = set(rarest[: int(share * len(words)) + 1])
        for other in {other for word in rarest for other in holders[word]}:
            if len(set(words) - set(split[other])) <= share * len(words):
                yield other, place
        for word in rarest:
            holders[word].append(place)


def brute_force(rows, similarity, pairs=lambda split, share: combinations(split, 2)):
    """The ``(doc_id, line number)`` pairs to drop, from all pairs of lines."""
    split = {
        (doc_id, number): tuple(words)
        for doc_id, text in rows
        for number, line in enumerate((text or "").split("\n"))
        if (words := regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower()))
    }
    distance = cache(edit_distance)
    share = 1 - Fraction(str(similarity))
    edges = [
        (a, b)
        for a, b in pairs(split, share)
        if distance(split[a], split[b]) <= share * max(len(split[a]), len(split[b]))
    ]
    return sorted(
        place
        for place, first in connected_components(split, edges).items()
        if place != first
    )


def dropped(found):
    return collect_sorted_rows(found.select("key.doc_id", F.explode("line_numbers")))


@pytest.fixture
def thorough(monkeypatch):
    """The search with so many blocks that it misses no pair of a test, all in one pass."""
    monkeypatch.setattr(line_blocks, "BLOCKS_PER_PASS", 400)
    return partial(lines.duplicate_lines, blocks=400)


@pytest.fixture
def tried(monkeypatch):
    """The numbers of pairs whose words are compared."""
    counts = []
    verified = lines._verified
    met = lines._met

    def counted(pairs, **others):
        counts.append(pairs.count())
        return verified(pairs, **others)

    def counted_in_place(seats, others, candidate, similar, how):
        counts.append(met(seats, others, candidate, F.lit(True), "inner").count())
        return met(seats, others, candidate, similar, how)

    monkeypatch.setattr(lines, "_verified", counted)
    monkeypatch.setattr(lines, "_met", counted_in_place)
    return counts


def test_the_default_blocks_find_nine_in_ten_fuzzy_lines_and_no_others(
    spark, data_folder
):
    rows = collect_sorted_rows(
        pq.read_table(data_folder / "sf0.01" / "documents.parquet"), "doc_id", "text"
    )
    equal, similar = (
        set(brute_force(rows, least, sharing_a_rare_word)) for least in (1, 0.8)
    )
    found = set(dropped(lines.duplicate_lines(make_corpus(spark, rows))))
    assert equal < found <= similar
    assert len(found - equal) >= 0.9 * len(similar - equal)


def test_packed_counters_give_each_bit_its_majority(spark):
    rows = [
        (size, size, [*range(size - 1), 0]) for size in (1, 3, 4, 128, 255, 256, 3_000)
    ]
    rows.append((9_999, 255, list(range(1, 510, 2))))
    seeds = [
        f"xxhash64(int(id), {seed})"
        for seed in range(len(line_blocks.FINGERPRINT_COLUMNS))
    ]
    _, *hashes = zip(*collect_sorted_rows(spark.range(3_000).selectExpr("id", *seeds)))

    def voters(words):
        return [word for word in set(words) for _ in range(1 + word % 2)]

    def majority(votes):
        return sum(
            (2 * sum(v >> bit & 1 for v in votes) > len(votes)) << bit
            for bit in range(63)
        )

    found = line_blocks.fingerprints(
        make_df(spark, "node long, length int, words array<int>", rows)
    )
    assert collect_sorted_rows(found, "node", *line_blocks.FINGERPRINT_COLUMNS) == [
        (node, *[majority([of[word] for word in voters(words)]) for of in hashes])
        for node, _, words in rows
    ]


def test_each_distinct_word_flips_the_parity_once(spark):
    rows = [
        (size, size + 1, [*range(size), 0]) for size in (*range(1, 18), 255, 256, 257)
    ]
    found = line_blocks.fingerprints(
        make_df(spark, "node long, length int, words array<int>", rows)
    )
    flips = [Counter(word // 2 % 64 for word in set(words)) for _, _, words in rows]
    assert [
        parity % 2**64 for _, parity in collect_sorted_rows(found, "node", "parity")
    ] == [sum(count % 2 << bit for bit, count in flipped.items()) for flipped in flips]


def test_a_line_is_known_by_its_folded_words_whatever_stands_between_them(spark):
    # These strings of odd characters are made up for the test.
    chance = random.Random(4)
    characters = "aZ9   \t\r_-.\xa0éΣİ²\u0301世\U0001d400\U0001f600"
    texts = ["".join(chance.choices(characters, k=size % 30)) for size in range(600)]
    docs = make_corpus(spark, list(enumerate(texts + EDGE_CASE_TEXTS)))
    split = docs.select("doc_id", F.posexplode(F.split("text", "\n")))
    expected = split.withColumn("words", normalized_words("col")).filter(
        "size(words) > 0"
    )
    digest = F.xxhash64(F.array_join("words", " "))
    codes = line_blocks.word_codes("words")
    columns = "place.key.doc_id", "place.line_number", "digest.a", "length", "words"
    assert collect_sorted_rows(
        lines._occurrences(docs).select(*columns)
    ) == collect_sorted_rows(
        expected.select("doc_id", "pos", digest, F.size("words"), codes)
    )


def test_lines_without_company_are_not_counted_bucket_by_bucket(spark, monkeypatch):
    counted, crowded = [], line_blocks._crowded

    def noted(seats):
        counted.append(seats.count())
        return crowded(seats)

    monkeypatch.setattr(line_blocks, "_crowded", noted)
    texts = [generate_text(40, number) for number in range(500)]
    rows = list(enumerate([*texts, replace_words(texts[0], 1, 0)]))
    assert dropped(lines.duplicate_lines(make_corpus(spark, rows))) == [(500, 0)]
    assert sum(counted) <= 2 * 20


def test_only_lines_that_repeat_are_ordered_by_place(spark, monkeypatch):
    ordered = []
    rows = list(enumerate(generate_text(3, number % 200) for number in range(203)))
    docs = make_corpus(spark, rows)
    group_by = type(docs).groupBy

    def noted(table, *keys):
        if list(map(str, keys)) == ["digest"]:
            ordered.append(table.count())
        return group_by(table, *keys)

    monkeypatch.setattr(type(docs), "groupBy", noted)
    assert dropped(lines.duplicate_lines(docs)) == [(200, 0), (201, 0), (202, 0)]
    assert ordered == [6]


def test_lines_meet_in_whichever_block_they_share(spark):
    chance = random.Random(5)
    blocks = line_blocks.Blocks(20, 16)
    rows = []
    masks = blocks.masks()
    for shared in masks:
        bits = chance.getrandbits(252)
        flips = {rest & -rest for mask in masks if (rest := mask & ~shared)}
        for fingerprint in (bits, bits ^ sum(flips)):
            rows.append((len(rows), 40, 0, *line_blocks._parts(fingerprint)))
    shapes = make_df(
        spark, ", ".join(f"{name} long" for name in line_blocks.SIGNATURE_COLUMNS), rows
    )
    with workspace(spark) as work:
        seats = line_blocks.candidate_bucket_entries(shapes, shapes, blocks, 0.8, work)
        assert collect_sorted_rows(seats, "node", "block") == [
            (node, node // 2) for node in range(40)
        ]


def test_long_lines_are_similar_up_to_the_threshold_however_their_pieces_align(spark):
    line, rows = list(range(2_015)), []
    for edits in (0, 403, 404):
        other = list(range(5_000, 5_000 + edits))
        rows.append((edits, line, other + line[edits:]))
        rows.append((edits, line, line[edits:]))
        rows.append((edits, line[: len(line) - edits], line))
    pairs = make_df(spark, "edits int, one array<int>, other array<int>", rows)
    similar = lines._is_within_edit_distance(
        lines._encode_words_as_chars("one"), lines._encode_words_as_chars("other"), 0.8
    )
    assert collect_sorted_rows(pairs.select("edits", similar)) == [
        (edits, edits <= 403) for edits, *_ in rows
    ]


def test_an_overfull_bucket_is_not_searched_and_loses_no_similar_lines(
    spark, monkeypatch
):
    fullest, in_company = [], line_blocks._in_company

    def noted(seats, similarity):
        fullest.append(
            seats.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
        )
        return in_company(seats, similarity)

    monkeypatch.setattr(line_blocks, "_in_company", noted)
    monkeypatch.setattr(line_blocks, "BUCKET_LINES", 4)
    monkeypatch.setattr(line_blocks, "SEARCHED_LINES", 16)
    texts = [
        replace_words(generate_text(60, size), 1, number)
        for size in (3, 12, 50)
        for number in range(size)
    ]
    rows = list(enumerate(texts))
    expected = brute_force(rows, 0.8)
    assert (
        dropped(lines.duplicate_lines(make_corpus(spark, rows))) == expected
        and len(expected) == 62
    )
    assert 4 < max(fullest) <= 16


@pytest.mark.parametrize("count", [0, 10**5, 10**8, 10**11])
def test_blocks_widen_with_the_corpus_and_keep_their_recall(count):
    blocks = line_blocks.Blocks.for_lines(count, 16, 0.8)
    masks = blocks.masks()
    deal = masks[: 252 // blocks.width]
    assert sum(deal).bit_count() == len(deal) * blocks.width
    assert [mask.bit_count() for mask in masks] == [blocks.width] * blocks.count
    assert count <= 32 * 2**blocks.width
    assert (1 - 0.9**blocks.width) ** blocks.count < 0.055


def test_the_lines_of_a_template_are_not_compared_with_each_other(spark, tried):
    template = (
        "internationalisation responsibilities characteristically misunderstandings"
    )
    text = "\n".join(
        f"{template} {generate_text(6, number)}" for number in range(8_000)
    )
    assert dropped(lines.duplicate_lines(make_corpus(spark, [(1, text)]))) == []
    assert sum(tried) < 8_000


def test_a_crowded_bucket_loses_no_similar_lines(spark, monkeypatch):
    originals = [generate_text(10 + number % 30, number) for number in range(150)]
    copies = [replace_words(line, len(line.split()) // 5, line) for line in originals]
    docs = make_corpus(spark, list(enumerate(originals + copies)))
    roomy = dropped(lines.duplicate_lines(docs))
    monkeypatch.setattr(line_blocks, "BUCKET_LINES", 1)
    assert dropped(lines.duplicate_lines(docs)) == roomy and len(roomy) > 50


@pytest.mark.parametrize("seed, at_scale", [(3, False), (3, True), (8, False)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, thorough, seed, at_scale):
    if at_scale:
        monkeypatch.setattr(line_blocks, "BUCKET_LINES", 12)
        monkeypatch.setattr(lines, "SLICE_LINES", 3)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    chance = random.Random(seed)
    pool = [generate_text(chance.randrange(1, 40), number) for number in range(60)]
    for family in range(5):
        members = [generate_text(60, ("family", family))]
        for number in range(30):
            members.append(replace_words(chance.choice(members), 1, (family, number)))
        pool += [*members, *(" ".join(line.split()[::-1]) for line in members[:4])]
    rows = [(number, "\n".join(chance.choices(pool, k=5))) for number in range(70)]

    expected = brute_force(rows, 0.8)
    assert len(expected) > len(brute_force(rows, 1)) + 20
    assert dropped(thorough(make_corpus(spark, rows))) == expected


def test_every_copy_at_the_threshold_goes_and_none_beyond_it(spark, thorough):
    rows, expected = [], []
    for length in [*range(5, 42), 57, 320]:
        for kind in ("replaced", "missing", "added", "beyond"):
            line = generate_text(length, (length, kind))
            shorter = " ".join(
                word for at, word in enumerate(line.split(), 1) if at % 5
            )
            pair = {
                "replaced": (line, replace_words(line, length // 5, length)),
                "missing": (line, shorter),
                "added": (shorter, line),
                "beyond": (line, replace_words(line, length // 5 + 1, length)),
            }[kind]
            expected += [(len(rows), 1)] * (kind != "beyond")
            rows.append((len(rows), "\n".join(pair)))
    assert dropped(thorough(make_corpus(spark, rows))) == expected


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9])
def test_lines_of_few_words_are_nearly_all_grouped(
    spark, monkeypatch, thorough, similarity
):
    monkeypatch.setattr(lines, "SLICE_LINES", 5)
    chance = random.Random(1)
    vocabulary = ["a" * size for size in range(1, 13)]
    texts = []
    for _ in range(60):
        line = chance.choices(vocabulary, k=chance.randrange(1, 30))
        for _ in range(4):
            texts.append(" ".join(line))
            for _ in range(chance.randrange(1, 5)):
                at = chance.randrange(len(line) + 1)
                added = chance.randrange(2)
                line[at : at + chance.randrange(2)] = chance.choices(
                    vocabulary, k=added
                )
    rows = list(enumerate(texts))
    found = thorough(make_corpus(spark, rows), similarity=similarity)
    found = set(dropped(found))
    expected = set(brute_force(rows, similarity))
    assert found <= expected and len(found) >= 0.98 * len(expected)


def test_odd_rows_keep_their_columns_and_their_first_occurrences(spark):
    long = generate_text(30_000, "long")
    rows = [
        (2, "Accept all cookies!\n\n---\nOwn line two\naccept  ALL cookies\r\n"),
        (1, "Own line one\nAccept all cookies.\n\n---"),
        (3, "accept all cookies\n "),
        (4, "twice\ntwice"),
        (4, "twice\ntwice"),
        (4, "same id\nother text"),
        (None, "own line one\nno id"),
        (5, long),
        (6, f"head\nplus {replace_words(long, 2, 0)}"),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    docs = make_corpus(spark, rows)
    found = lines.duplicate_lines(docs)
    cut = lines.drop_lines(docs, found)
    assert cut.columns == docs.columns
    assert collect_sorted_rows(cut.drop("doc_id", "text").distinct()) == [
        tuple(COLLIDING_COLUMNS)
    ]
    assert collect_sorted_rows(cut, "doc_id", "text") == [
        (None, "no id"),
        rows[1],
        (2, "\n---\nOwn line two\n"),
        (3, " "),
        (4, "same id\nother text"),
        (4, "twice"),
        (4, "twice"),
        (5, long),
        (6, "head"),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    filled = lines.drop_lines(docs, found, keep_emptied=False, report_as="cut")
    assert filled.count() == len(rows) - 1
    assert collect_sorted_rows(filled.filter("doc_id < 4"), "doc_id", "cut") == [
        (1, []),
        (2, [0, 4]),
    ]


def test_a_counter_does_not_hide_a_line_but_rows_of_numbers_stay(spark):
    rows = [
        (n, f"This page was viewed {n}00 times\nTotal {n}1 {n}2 {n}3 {n}4")
        for n in range(60)
    ]
    assert dropped(lines.duplicate_lines(make_corpus(spark, rows))) == [
        (n, 0) for n in range(1, 60)
    ]


def test_a_large_group_is_linked_without_listing_its_pairs(spark, tried):
    text = "\n".join(f"This page was viewed {number} times" for number in range(3_000))
    found = lines.duplicate_lines(make_corpus(spark, [(1, text)]))
    assert dropped(found) == [(1, number) for number in range(1, 3_000)]
    assert sum(tried) <= 8 * 3_000


def test_lines_around_one_passage_are_grouped_without_listing_their_pairs(
    spark, monkeypatch
):
    listed, verified = [], lines._verified

    def counted(pairs, **others):
        listed.append(pairs.count())
        return verified(pairs, **others)

    monkeypatch.setattr(lines, "_verified", counted)
    chance = random.Random(2)
    passage = generate_text(18, "passage")
    common = generate_text(6, "common").split()
    texts = [f"{passage} {' '.join(chance.choices(common, k=12))}" for _ in range(150)]
    rows = list(enumerate(texts))
    expected = brute_force(rows, 0.8)
    assert (
        dropped(lines.duplicate_lines(make_corpus(spark, rows))) == expected
        and len(expected) > 100
    )
    assert sum(listed) <= 8 * len(rows)


@pytest.mark.parametrize("carried_words", [0, 20, 256])
def test_slices_alone_link_lines_whether_or_not_they_carry_their_words(
    spark, monkeypatch, carried_words
):
    no_pairs = make_df(spark, "node long, partner long", [])
    monkeypatch.setattr(lines, "_neighbour_pairs", lambda seats, similarity: no_pairs)
    monkeypatch.setattr(lines, "CARRIED_WORDS", carried_words)
    monkeypatch.setattr(lines, "SLICE_LINES", 2)
    monkeypatch.setattr(line_blocks, "BUCKET_LINES", 3)
    texts = []
    for family in range(12):
        words = generate_text(14, ("carried", family)).split()
        words += words[: 4 + family % 4]
        texts += [words, words[:-3], [*words, *words[:4]], words[::-1], words[:0:-1]]
    rows = [(number, " ".join(words)) for number, words in enumerate(texts)]
    expected = brute_force(rows, 0.8)
    assert (
        dropped(lines.duplicate_lines(make_corpus(spark, rows))) == expected
        and len(expected) == 36
    )


def test_only_the_search_goes_without_overflow_checks(spark, monkeypatch):
    checked = {}

    def noted(step):
        def run(rows):
            checked[step.__name__] = spark.conf.get("spark.sql.ansi.enabled")
            return step(rows)

        return run

    monkeypatch.setattr(lines, "_occurrences", noted(lines._occurrences))
    monkeypatch.setattr(lines, "fingerprints", noted(lines.fingerprints))
    assert dropped(
        lines.duplicate_lines(make_corpus(spark, [(1, "again\nagain")]))
    ) == [(1, 1)]
    assert checked == {"_occurrences": "true", "fingerprints": "false"}
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_lines_with_equal_fingerprints_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr(lines, "SLICE_LINES", 20)
    chance = random.Random(6)
    same = generate_text(12, "same words").split()
    texts = [chance.sample(same, len(same)) for _ in range(90)]
    texts += [[*words[1:], words[0]] for words in texts[:10]]
    rows = [(number, " ".join(words)) for number, words in enumerate(texts)]
    assert dropped(lines.duplicate_lines(make_corpus(spark, rows))) == [
        (n, 0) for n in range(90, 100)
    ]


def test_an_empty_table_has_no_lines(spark):
    docs = make_corpus(spark, [])
    assert (
        collect_sorted_rows(lines.drop_lines(docs, lines.duplicate_lines(docs))) == []
    )


@pytest.mark.parametrize("edges_per_task", [stars.EDGES_PER_TASK, 0])
def test_components_of_a_path_a_star_and_a_loop(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(stars, "EDGES_PER_TASK", edges_per_task)
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(199, n) for n in range(100, 199)],
        (7, 7),
        (300, 300),
    ]
    expected = connected_components({node for edge in edges for node in edge}, edges)
    found = stars.star_components(make_df(spark, "a long, b long", edges * 2))
    assert collect_sorted_rows(found) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
