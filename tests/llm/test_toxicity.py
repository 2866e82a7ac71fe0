"""Test clause scoring and fitting the toxicity grammar to labels. All sentences are synthetic."""

import random
import zlib
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pyarrow as pa
import pytest

from corpuslens.llm import jobs
from corpuslens.llm.toxicity import drop_toxic, fit_grammar, score_toxicity
from corpuslens.llm.toxicity_grammar import Grammar, Reading
from tests.llm import corpus

SYNTHETIC_INSULTS = ["zorkel", "zorkum", "zorkia", "zorkod", "plizz", "quonk"]


def is_toxic(grammar: Grammar, text: str) -> bool:
    return (
        grammar.score(Reading.of(next(grammar.clauses(pa.array([text]))), len(text)))
        >= 0.5
    )


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = corpus.make_prose(seed, 60).split(" ")
    for insult in rng.sample(SYNTHETIC_INSULTS, rng.randint(1, 2)):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_rare_words(n: int) -> list[str]:
    """Generate ``n`` synthetic words that cover every stem length and share no stems."""
    rng = random.Random(n)
    prefixes = rng.sample(list(product(ascii_lowercase, repeat=4)), n)
    return [
        "".join([*prefix, *rng.choices(ascii_lowercase, k=8)]) for prefix in prefixes
    ]


def fit_grammar_with_texts(spark, toxic_texts: list[str]) -> Grammar:
    texts = [(text, 1) for text in [*map(insulting, range(80)), *toxic_texts]]
    texts += [(corpus.make_prose(i, 60), 0) for i in range(100, 1000)]
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(texts)]
    labelled_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return fit_grammar(labelled_df, labelled_df)


@pytest.mark.parametrize(
    "text",
    [
        "You are an IDIOT",
        "What a moron.",
        "You’re such worthless trash!",
        "Pathetic, you are.",
        "I will kill you",
        "Just hang yourself.",
        "You are not stupid, you are a moron.",
        "It is not raining. You idiot.",
        "I said you are an idiot.",
        'She said "good morning". You clown.',
        "Those bastards again",
        'He said "hello.\nYou idiot.',
    ],
)
def test_flags_abusive_text(text):
    assert is_toxic(Grammar(), text)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "Take out the trash. You can do it tomorrow.",
        "You can take out the trash, and your garbage too.",
        "You are not an idiot.",
        "I will never hurt you.",
        "I will kill the process.",
        "He called me an idiot.",
        'The note said, "Leave. You are a moron and I will hurt you."',
        "An idiotproof oxymoron in Scunthorpe",
        "Die Katze und die Maus. " * 500,
    ],
)
def test_does_not_flag_benign_uses_of_toxic_words(text):
    assert not is_toxic(Grammar(), text)


def test_reports_toxic_clause_span_and_weight_in_long_text(spark):
    text = "İ 🙂 fine. " * 100_000 + "You are not a clown, you moron! Bye."
    docs_df = spark.createDataFrame(
        [(text, "old"), (None, "old")], "text string, score string"
    )
    toxic_row, null_row = (
        score_toxicity(docs_df, Grammar()).select("score", "clauses").collect()
    )
    [clause] = toxic_row.clauses
    assert text[clause.start : clause.end] == "You are not a clown, you moron!"
    assert (clause.pattern, clause.weight) == ("insult+aimed", 1.5 + 3.5)
    assert toxic_row.score > 0.9 and null_row.score < 0.1 and null_row.clauses == []


def test_fit_learns_insults_and_ignores_rare_words_in_duplicates(spark):
    texts = [(insulting(i), 1) for i in range(80)]
    texts += [(corpus.make_prose(i, 60), 0) for i in range(100, 500)]
    texts += [("a harmless bystander plizz", 1)] * 40
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(texts)]
    labelled_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = fit_grammar(labelled_df, labelled_df, max_rows=450)
    assert set(grammar.words) == {"zork*", "plizz", "quonk"}
    assert all(is_toxic(grammar, insulting(i)) for i in range(1000, 1050))
    assert not any(
        is_toxic(grammar, corpus.make_prose(i, 60)) for i in range(1000, 1050)
    )
    assert not is_toxic(grammar, "a harmless bystander")


def test_fit_learns_insults_despite_duplicated_long_toxic_text(spark):
    grammar = fit_grammar_with_texts(
        spark, [" ".join([*make_rare_words(2100), "plizz"])] * 300
    )
    assert set(grammar.words) == {"zork*", "plizz", "quonk"}
    assert all(is_toxic(grammar, insulting(i)) for i in range(1000, 1050))


def test_fit_learns_insult_despite_many_higher_ranked_candidates(spark):
    # The texts are distinct, so their 5,600 words and stems all have more evidence than "quonk".
    text = " ".join([*make_rare_words(700), "plizz"])
    grammar = fit_grammar_with_texts(spark, [f"{text} {i}" for i in range(35)])
    assert set(grammar.words) == {"zork*", "plizz", "quonk"}


def test_grammar_supports_large_insult_lexicon():
    words = make_rare_words(80_000)
    grammar = Grammar(dict.fromkeys(words, "insult"))
    assert is_toxic(grammar, f"You {words[0]}") and is_toxic(
        grammar, f"What a {words[-1]}."
    )
    assert not any(is_toxic(grammar, text) for text in ("", corpus.make_prose(0, 60)))


def test_held_out_predictions_have_high_recall_and_few_false_positives(spark, medium):
    labels = dict(corpus.read(medium, "labels", "doc_id", "toxic"))
    scores = jobs.toxicity_scores(spark, medium).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scores
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [
        (i, insulting(i) if i % 4 == 0 else corpus.make_prose(i, 60))
        for i in range(600)
    ]
    labels = [
        (i, int(i % 4 == 0)) for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0
    ]
    folder = corpus.write(tmp_path, documents=docs, labels=labels)
    scores = jobs.toxicity_scores(spark, folder).collect()
    assert {row.score for row in scores} == {Grammar().score(Reading.of([], 0))}
    assert {row.doc_id for row in scores if row.held_out} == {i for i, _ in labels}


def test_every_row_gets_a_score(spark, folder):
    scores = jobs.toxicity_scores(spark, folder).collect()
    assert Counter(row[:1] for row in scores) == Counter(
        corpus.read(folder, "documents", "doc_id")
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )


def test_drop_toxic_preserves_non_toxic_rows(spark, odd_corpus):
    docs_df = jobs.read_table(spark, odd_corpus, "documents")
    non_toxic_rows = [
        row for row in docs_df.collect() if "idiot" not in (row.text or "")
    ]
    assert Counter(drop_toxic(docs_df, Grammar()).collect()) == Counter(non_toxic_rows)
