from itertools import product

from aerostar.llm.toxicity import AIM, FORWARD, NEGATED, NEGATION, REPORT, REPORTED, SYMBOLS, TARGETED, THREAT, Grammar, _aiming, fit, score


def test_a_clause_is_read_to_its_ends():
    """Made-up clauses with hundreds of characters between a find and its context."""
    weights = lambda text: [weight for *_, weight in Grammar({"idiot": 1.0}).clauses(text)]
    far = " and so on" * 40
    assert weights(f"kill{far} you") == weights("kill you") == [THREAT * TARGETED]
    assert weights(f"someone said{far} idiot") == weights("someone said idiot") == [REPORTED]
    assert weights(f"kill{far}. you") == []


def test_composition_equals_its_parts_in_turn():
    parts = [_aiming(2), NEGATION, REPORT, AIM]
    for symbols in product([s for s in SYMBOLS if not s[1].startswith("aimed")], repeat=3):
        expected, weights = list(symbols), [1.0] * 3
        for part in parts:
            steps = list(part.run(expected))
            expected, weights = [out for out, _ in steps], [w * weight for w, (_, weight) in zip(weights, steps)]
        assert list(FORWARD.run(symbols)) == list(zip(expected, weights))


def test_threats_need_somebody_they_are_aimed_at():
    """Made-up threats and harmless uses of the same verbs."""
    weights = lambda text: [weight for *_, weight in Grammar({"kill": 1.0, "idiot$": 1.0}).clauses(text)]
    assert weights("he killed you") == weights("ich werde dich töten") == [THREAT * TARGETED]
    assert weights("kill the process") == weights("she killed the process") == weights("you. kill the process") == []
    assert weights("i will never hurt you") == [THREAT * TARGETED * NEGATED]
    assert weights("she is an idiot") == [TARGETED] and weights("idiots") == []


def test_labelled_insults_are_learnt(spark):
    """Made-up texts; odd rows carry the insult, and some documents or labels lack an id, a text or a value."""
    text = lambda k: f"you are a blorfhead number {k}" if k % 2 else f"here is a plain text number {k}"
    docs = spark.createDataFrame([(k, text(k), 1) for k in range(200)] + [(None, text(1), 1), (500, None, 1)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(k, k % 2) for k in range(120)] + [(None, 1), (500, None), (501, 1)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["predicted"] for r in score(docs, fit(docs, labels)).collect() if r["doc_id"] is not None}
    assert all(got[k] == k % 2 for k in range(200)) and got[500] == 0
    assert {r["predicted"] for r in score(docs, fit(docs, labels.limit(0))).collect()} == {0}
