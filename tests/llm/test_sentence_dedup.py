"""Tests for sentence span deduplication against a pure-Python reference, using synthetic texts."""

import random
import re

from chartroom.llm.sentence_dedup import remove_repeated_sentences
from tests.llm.support import DOCS_SCHEMA, generate_text
from tests.support import assert_same_rows, make_df


def split_into_sentences(text: str) -> list[str]:
    sentences = [""]
    for word, whitespace in re.findall(r"(\S+)(\s*)", text, re.ASCII):
        sentences[-1] += word + whitespace
        if "\n" in whitespace or re.search(r"""[.!?]["')\]]?\Z""", word):
            sentences.append("")
    return list(filter(None, sentences))


def reference_sentence_dedup(
    texts: list[str], span_sentences: int, min_words: int, ample_words: int
) -> list[str]:
    seen, results = set(), []
    for text in texts:
        sentences, duplicate_indices = split_into_sentences(text), set()
        for start in range(len(sentences)):
            suffix = tuple(tuple(sentence.split()) for sentence in sentences[start:])
            prefixes = [suffix[: last + 1] for last in range(len(suffix))]
            full_spans = [
                prefix
                for prefix in prefixes
                if len(prefix) >= span_sentences and sum(map(len, prefix)) >= min_words
            ][:1]
            shorter_prefixes = (
                prefixes[: len(full_spans[0]) - 1] if full_spans else prefixes
            )
            word_threshold_spans = [
                prefix
                for prefix in shorter_prefixes
                if sum(map(len, prefix)) >= ample_words
            ]
            for span in full_spans + word_threshold_spans[:1]:
                duplicate_indices.update(
                    range(start, start + len(span)) if span in seen else ()
                )
                seen.add(span)
        indent = text[: len(text) - len(text.lstrip())]
        results.append(
            indent
            + "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in duplicate_indices
            )
        )
    return results


def test_dedup_matches_reference_on_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "é ",
        "b. ",
        "b.\t ",
        "c!\n",
        'd?" ',
        "a\n\n",
        "e) ",
        "longer-than-eight-bytes. ",
    ]
    texts = [
        " " * (n % 2) + "".join(rng.choices(fragments, k=rng.randint(0, 30)))
        for n in range(400)
    ]
    expected = reference_sentence_dedup(texts, 3, 4, 5)
    assert 100 < sum(text != result for text, result in zip(texts, expected)) < 380
    docs_df = make_df(spark, DOCS_SCHEMA, list(enumerate(texts))[::-1]).repartition(3)
    deduped_df = remove_repeated_sentences(
        docs_df, span_sentences=3, min_words=4, ample_words=5
    )
    assert_same_rows(deduped_df.select("doc_id", "text"), enumerate(expected))


def test_truncated_spans_detect_all_duplicate_passages_without_false_positives(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 30))) for _ in range(120)]
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    deduped_rows = (
        remove_repeated_sentences(
            docs_df, min_words=99, ample_words=99, passage_words=10
        )
        .orderBy("doc_id")
        .collect()
    )

    def find_duplicate_windows(n: int, width: int) -> list[set[int]]:
        preceding_text = "|".join([*texts[:n], ""])
        text = texts[n]
        ends = (
            end
            for end in range(width, len(text) + 1)
            if text[end - width : end] in preceding_text + text[: end - 1]
        )
        return [set(range(end - width, end)) for end in ends]

    assert sum(bool(row.removed_spans) for row in deduped_rows) > 20
    for n, row in enumerate(deduped_rows):
        removed_positions = {
            offset // 2 for span in row.removed_spans for offset in range(*span)
        }
        spans = [
            window
            for window in find_duplicate_windows(n, 8)
            if window <= removed_positions
        ]
        assert removed_positions == set().union(*spans)
        assert all(
            any(span <= passage for span in spans)
            for passage in find_duplicate_windows(n, 10)
        )


def test_keeps_first_occurrence_and_handles_edge_case_rows(spark):
    rng = random.Random(2)
    passage = " ".join(generate_text(rng, count) for count in (3, 25, 12, 9, 2))
    long_sentence = generate_text(rng, 55)
    long_text = " ".join(generate_text(rng, 15) for _ in range(20_000))
    contexts = {
        n: (generate_text(rng, 9), generate_text(rng, 9)) for n in range(10, 2000)
    }
    cases = [
        (1, f"{passage}\n{long_sentence}", f"{passage}\n{long_sentence}"),
        (2, f"{long_text} {passage}", f"{long_text} "),
        (3, long_sentence, ""),
        (4, None, None),
        (5, "", ""),
        *((doc_id, "Yes. No. Yes.", "Yes. No. Yes.") for doc_id in (6, 7)),
        *(
            (n, f"{before} {passage} {after}", f"{before} {after}")
            for n, (before, after) in contexts.items()
        ),
    ]
    rows = [case[:2] for case in cases] + [cases[0][:2], (None, "no id")]
    docs_df = make_df(spark, DOCS_SCHEMA, rows).selectExpr(
        "*", "1 AS hash", "2 AS ranges", "3 AS removed_spans"
    )
    deduped_df = remove_repeated_sentences(docs_df).drop("removed_spans")
    assert_same_rows(
        deduped_df,
        [(doc_id, expected_text, 1, 2) for doc_id, _, expected_text in cases],
    )


def test_removes_duplicate_passage_at_any_offset_and_preserves_surrounding_words(spark):
    rng = random.Random(3)

    def generate_unique_words(
        prefix: str, count: int, sentence_end_prob: float
    ) -> list[str]:
        return [
            f"{prefix}-{n}" + "." * (rng.random() < sentence_end_prob)
            for n in range(count)
        ]

    rows, duplicates = [], {}
    for doc_id in range(0, 600, 2):
        sentence_end_prob = rng.choice([0, 0.02, 0.05, 0.1, 0.3])
        passage = generate_unique_words(
            f"shared{doc_id}", rng.choice([50, 51, 60, 200]), sentence_end_prob
        )
        for target_id in (doc_id, doc_id + 1):
            context = generate_unique_words(f"own{target_id}", 80, sentence_end_prob)
            offset = rng.choice([0, 7, 40, 80])
            rows.append(
                (target_id, " ".join(context[:offset] + passage + context[offset:]))
            )
        duplicates[doc_id + 1] = passage, context
    deduped_texts = dict(
        remove_repeated_sentences(make_df(spark, DOCS_SCHEMA, rows))
        .select("doc_id", "text")
        .collect()
    )

    assert all(
        deduped_texts[doc_id] == text
        for doc_id, text in rows
        if doc_id not in duplicates
    )
    for doc_id, (passage, context) in duplicates.items():
        remaining_words = deduped_texts[doc_id].split()
        assert [word for word in remaining_words if word.startswith("own")] == context
        assert not any(
            set(passage[start : start + 50]) <= set(remaining_words)
            for start in range(len(passage) - 49)
        )


def test_single_word_repetition_keeps_only_words_outside_duplicate_spans(spark):
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(1, "la " * 200_000), (2, "la " * 50), (3, "di " * 29)]
    )
    deduped_df = remove_repeated_sentences(docs_df).select("doc_id", "text")
    assert_same_rows(
        deduped_df, [(1, "la " + "la " * 10), (2, "la " * 10), (3, "di " * 29)]
    )


def test_removes_duplicates_in_scripts_without_spaces(spark):
    rng = random.Random(4)

    def generate_chars(base_char: str, count: int) -> str:
        return "".join(chr(ord(base_char) + rng.randrange(40)) for _ in range(count))

    passage = f"{generate_chars('一', 8)}。{generate_chars('あ', 8)}GPU！「{generate_chars('𠀀', 8)}？」"
    before = f"{generate_chars('一', 9)}。"
    after = f"{generate_chars('あ', 9)}。"
    unpunctuated = generate_chars("ก", 300)
    cases = [
        (passage, passage),
        (passage, ""),
        (before + passage + after, before + after),
        *[("好。不。好。", "好。不。好。")] * 2,
        (unpunctuated, unpunctuated),
        (unpunctuated, ""),
    ]
    prefix = generate_chars("一", 30)
    suffix = generate_chars("あ", 30)
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        list(enumerate([*(text for text, _ in cases), prefix + unpunctuated + suffix])),
    )
    *deduped_texts, text_with_context = (
        row["text"]
        for row in remove_repeated_sentences(docs_df).orderBy("doc_id").collect()
    )
    assert deduped_texts == [text for _, text in cases]
    assert re.fullmatch(f"{prefix}[{unpunctuated}]{{0,20}}{suffix}", text_with_context)
