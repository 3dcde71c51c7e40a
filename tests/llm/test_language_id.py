import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlake.llm import language_id
from ledgerlake.llm.language_id import document_languages, identify, learn, profiles, separate
from tests.llm.conftest import by_id

# Made-up sentences of four languages from two families.
SENTENCES = {
    "es": ["El perro de mi hermano corre por la calle", "Hoy compramos pan y queso en el mercado", "La niña lee un libro junto a la ventana"],
    "pt": ["O cão do meu irmão corre pela rua", "Hoje compramos pão e queijo no mercado", "A menina lê um livro junto à janela"],
    "en": ["My brother's dog is running down the street", "Today we bought bread and cheese at the market",
           "The girl is reading a book by the window"],
    "de": ["Der Hund meines Bruders läuft die Straße hinunter", "Heute kauften wir Brot und Käse auf dem Markt",
           "Das Mädchen liest am Fenster ein Buch"],
}


def labelled(spark, sentences, copies=1):
    rows = [(k * 100 + c, text, lang) for c in range(copies) for lang, texts in sentences.items()
            for k, text in enumerate(texts, 10 * len(lang) + 1000 * sorted(sentences).index(lang))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_documents_get_their_language(spark, sf_small):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = document_languages(spark, sf_small).collect()
    assert len(rows) == len(labels)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    unseen = [r.lang_pred == labels[r.doc_id] for r in rows if r.held_out and labels[r.doc_id]]
    assert sum(unseen) >= 0.97 * len(unseen)


def test_languages_meet_within_their_family_only(spark):
    model = learn(labelled(spark, SENTENCES))
    assert model.families.classes == ["Germanic", "Romance"]
    assert {name: found.classes for name, found in model.languages.items()} == {"Germanic": ["de", "en"], "Romance": ["es", "pt"]}
    new = {1: "el libro de la niña", 2: "o livro da menina não", 3: "the street and the window", 4: "das Buch auf der Straße",
           5: "DIE STRASSE UND DAS MÄDCHEN"}
    docs = spark.createDataFrame(list(new.items()), "doc_id long, text string")
    assert by_id(identify(docs, model), "language") == {1: ("es",), 2: ("pt",), 3: ("en",), 4: ("de",), 5: ("de",)}


def test_separating_weights_are_the_best_ones():
    rng = np.random.default_rng(5)
    rows, sides = rng.normal(size=(60, 3)), np.repeat([1, -1], 30)
    rows[:30] += 1.0

    def loss(weights):
        return weights @ weights / 2 + np.maximum(0, 1 - sides * (rows @ weights[:-1] + weights[-1])).sum()

    found = separate(rows, sides, cost=1.0)
    assert all(loss(found) <= loss(found + step) + 0.02 for step in rng.normal(scale=0.3, size=(2000, 4)))


def test_profiles_count_runs_of_each_text_alone():
    texts = ["Abc, 12 abc", "abc abc", None, "", "é" * 50, "z"]
    together = profiles(pa.array(texts))
    assert all((profiles(pa.array([t], pa.string())) == row).all() for t, row in zip(texts, together))
    assert (together[0] == together[1]).all() and not together[2:4].any()


def test_texts_without_letters_are_undetermined(spark):
    model = learn(labelled(spark, SENTENCES))
    odd = [(1, None), (2, ""), (3, "123 !? …"), (4, "x"), (None, "the dog"), (5, "la calle " * 200_000), (5, "la calle"), (6, "漢字")]
    docs = spark.createDataFrame(odd, "doc_id long, text string").withColumn("language", F.lit("xx")).withColumn("lang", F.lit("xx"))
    rows = identify(docs, model).collect()
    assert len(rows) == len(odd)
    assert {r.doc_id for r in rows if r.language == "und"} == {1, 2, 3} and all(r.score == 0 for r in rows if r.language == "und")
    assert [r.language for r in rows if r.doc_id == 5] == ["es", "es"]
    assert identify(docs.limit(0), model).count() == 0


def test_few_or_no_labels(spark):
    docs = labelled(spark, SENTENCES)
    none = learn(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.language, r.score) for r in identify(docs, none).collect()} == {("und", 0.0)}
    one = learn(docs.where("lang = 'es'"))
    assert {r.language for r in identify(docs, one).collect()} == {"es"}
    # Codes of one language with regions are compared within its family, unlisted ones with everything.
    regions = learn(docs.withColumn("lang", F.when(F.col("lang") == "pt", "es-MX").when(F.col("lang") == "de", "qx").otherwise(F.col("lang"))))
    assert {name: found.classes for name, found in regions.languages.items()} == {
        "Germanic": ["en"], "Romance": ["es", "es-MX"], "qx": ["qx"]}


def test_drawn_texts_are_bounded(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language_id, "stored", lambda rows, purpose: seen.append(rows.count()) or rows)
    learn(labelled(spark, SENTENCES, copies=200), texts_per_class=20)
    assert 40 <= seen[0] <= 160
