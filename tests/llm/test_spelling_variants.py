import random
from collections import Counter

from orderflow.llm.spelling_variants import Acceptor, count_words, group_variants, near_words, spelling_variants


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def made_up_words(seed, size, letters="abç", lengths=(1, 9)):
    rng = random.Random(seed)
    return {"".join(rng.choices(letters, k=rng.randint(*lengths))): rng.choice([5, 6, 30, 200, 1500]) for _ in range(size)}


def test_acceptor_leads_through_every_near_pair_once():
    words = sorted(made_up_words(1, 300))
    found = [tuple(sorted(pair)) for *pair, _ in Acceptor(words).one_edit_apart()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if a < b and one_edit_apart(a, b)}


def test_acceptor_is_minimal():
    assert len(Acceptor(sorted(["tops", "taps", "top", "tap"])).arcs) == 5


def test_near_words_equal_all_pairs_also_when_regions_are_split(spark):
    words = made_up_words(2, 250) | {"x" * 3000: 7, "x" * 3001: 9, "x" * 2999 + "y": 5}
    want = {(a, b) for a in words for b in words if a < b and one_edit_apart(a, b)}
    table = spark.createDataFrame([*words.items()], "word string, n long")
    for crowd in (5000, 3):
        found = [tuple(sorted((row["one"], row["other"]))) for row in near_words(table, crowd).collect()]
        assert len(found) == len(set(found))
        assert set(found) == want


def expected(words):
    near = {word: [other for other in words if one_edit_apart(word, other)] for word in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word
    return {(word, form[word], root(word), n, len(near[word]), words.get(form[word])) for word, n in words.items()}


def test_variants_equal_brute_force(spark):
    words = made_up_words(3, 200, lengths=(3, 6))
    found = group_variants(spark.createDataFrame([*words.items()], "word string, n long")).collect()
    assert len(found) == len(words)
    assert set(map(tuple, found)) == expected(words)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Ärzte Häuser häuser HÄUSER, haeuser_haeuser", None, "", "häuser1häuser ÄÄÄÄÄÄ×÷", "häuser" * 2]
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, word int")
    words = Counter({"häuser": 4, "haeuser": 2, "ÄÄÄÄÄÄ×÷": 1, "häuserhäuser": 1, "hÄuser": 1})
    assert dict(map(tuple, count_words(docs, 6, 1).collect())) == words
    assert dict(map(tuple, count_words(docs, 6, 2).collect())) == {"häuser": 4, "haeuser": 2}


def test_no_documents_give_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
