"""Line templates and subword encoding on small and odd texts."""

import os

import numpy as np
import pytest
import sentencepiece

from journey.llm.line_templates import drop_recurring_lines, templates
from journey.llm.subwords import Encoder, encode_subwords


@pytest.fixture
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_templates_generalise_fields():
    a, b = b"Posted by anna on 12 May 2021 in the travel section of our site", b"Posted by anna on 3 May 1999 in the travel section of our site"
    other_name, other = a.replace(b"travel section", b"garden corner"), b"Posted by anna on the roof with a cat that sings in the night rain"
    assert templates(a)[0] == templates(b)[0]
    assert templates(a)[0] != templates(other_name)[0] and set(templates(a)) & set(templates(other_name))
    assert not set(templates(a)) & set(templates(other)) and templates(b" \t") == []


def test_recurring_lines_stay_once(spark, odd_docs):
    lines = "Read {} more stories like this one on our front page today"
    texts = {i: f"{chr(97 + i)} own first line\n{lines.format(i)}\n{chr(97 + i)} own last line" for i in range(6)}
    copies = {10 + i: "a copied text\nwith a second line\nand a third one" for i in range(9)}
    rows = [*(texts | copies).items(), (20, None), (21, ""), (22, "\n\n"), (3, texts[3])]
    docs = spark.createDataFrame([(i, 5, t, "z") for i, t in rows], "doc_id long, n_dropped_lines int, text string, marks string")
    got = drop_recurring_lines(docs).collect()
    want = {i: t if i == 0 or i not in texts else t.replace(lines.format(i) + "\n", "") for i, t in rows}
    assert len(got) == len(rows) and {r.doc_id: r.text for r in got} == want
    assert {r.n_dropped_lines for r in got if 0 < r.doc_id < 6} == {1} and {r.marks for r in got} == {"z"}
    assert drop_recurring_lines(odd_docs).drop("n_dropped_lines").columns == odd_docs.columns
    assert drop_recurring_lines(odd_docs).count() == odd_docs.count() and drop_recurring_lines(docs.limit(0)).count() == 0


def kept_texts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in drop_recurring_lines(docs).orderBy("doc_id").collect()]


def test_copies_do_not_hide_a_recurring_line(spark):
    """One text with the line is copied far more often than the line stands in other texts."""
    line = "All rights to this page are reserved by its owner"
    own = [(f"{w} begins here", f"{w} ends here") for w in ("ash", "birch", "cedar", "elm", "fir")]
    texts = [f"{a}\n{line}\n{b}" for a, b in own + [own[4]] * 40]
    assert kept_texts(spark, texts) == [texts[0], *[t.replace(f"{line}\n", "") for t in texts[1:]]]


def test_fixed_header_leaves_different_articles(spark):
    """The inner lines of the header always have the same neighbours."""
    header = "Garden news of the week\nHome | Plants | Tools\nWritten by people who love plants\nSubscribe to our letter\n"
    articles = ["Ash trees grow slowly at first.", "Why does a birch need so much light?", "Cedar wood keeps moths away."]
    copied = "A poem of two lines\nthat stands on many pages"
    assert kept_texts(spark, [*(header + a for a in articles), *[copied] * 4]) == [header + articles[0], *articles[1:], *[copied] * 4]


def test_short_lines_with_a_name(spark):
    """The fewer words are fixed, the more texts it takes. Names and texts are made up for the test."""
    names = ["Anna", "Ben", "Carla", "Dov", "Elif", "Finn"]
    photo, rare = "Photo sent in by our reader {}", "It was a {}"
    texts = [f"{n} has a first line\n{photo.format(n)}\n{rare.format(n)}" for n in names]
    assert kept_texts(spark, texts) == [texts[0], *[t.replace(photo.format(n) + "\n", "") for t, n in zip(texts[1:], names[1:], strict=True)]]


def test_tables_and_common_sentences_stay(spark):
    """Rows of numbers and short sentences that people write again and again. All texts are made up for the test."""
    own = ["The ship left early.", "Nobody came to the door.", "Her letter arrived on Monday.", "Rain fell all night."]
    numbers = ["3 8 1\n2021-01-05,14.3,17.9", "4 0 2\n2021-02-11,9.1,3.3", "7 7 7\n2022-12-01,1.5,2.0", "1 2 3\n2020-06-30,11.2,8.4"]
    texts = [f"{a}\nI do not know.\n{n}\n| 12 | 9 kg |" for a, n in zip(own, numbers, strict=True)]
    assert kept_texts(spark, texts) == texts


def test_short_lines_need_more_texts_in_a_larger_corpus(spark):
    """Five of 4,000 made-up texts hold a short line by chance; a long one is boilerplate."""
    short, long = "I saw you there.", "Subscribe to our letter and never miss a story again"
    texts = [f"opening {i} of {i % 7}\n{short if i < 5 else i}\n{long if i < 5 else i}" for i in range(4000)]
    got = kept_texts(spark, texts)
    assert [short in t for t in got[:5]] == [True] * 5 and [long in t for t in got[:5]] == [True, *[False] * 4]


def test_near_copies_stay_whole_if_one_is_counted(spark):
    story = "\n".join(f"Line number {w} of a story that somebody copied" for w in ("one", "two", "three"))
    texts = [f"{story}\n{end}" for end in ("First ending.", "Second ending.", "Third ending.", "Fourth ending.")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one = docs.where("doc_id = 0")
    assert [r.text for r in drop_recurring_lines(docs, among=one).orderBy("doc_id").collect()] == texts
    assert drop_recurring_lines(docs).agg({"n_dropped_lines": "sum"}).first()[0] == 9


def test_encoding_equals_library_and_spans_tile_the_text(spark, odd_docs, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    source = {(r.doc_id, r.text or "") for r in odd_docs.collect()}
    rows = encode_subwords(odd_docs, model).collect()
    got = {(r.doc_id, tuple(r.ids), r.decoded) for r in rows}
    assert got == {(d, tuple(library.encode(t, add_eos=True)), library.decode(library.encode(t, add_eos=True))) for d, t in source}
    for r in rows:
        assert len(r.begins) == len(r.ids) + 1 and r.begins[0] == 0 and r.begins == sorted(r.begins)
        assert any(d == r.doc_id and len(t.encode()) == r.begins[-1] for d, t in source)
    assert encode_subwords(odd_docs.limit(0), model).count() == 0


def test_spans_equal_the_library_s(model):
    with open(model, "rb") as file:
        encoder = Encoder(file.read())
    text = "Straße  in\n\nZürich: 12 € – naïve café"
    ids, begins, _ = encoder.encode(text.encode())
    pieces = encoder.processor.encode(text, return_type="proto").pieces
    known = [(k, p.begin) for k, p in enumerate(pieces) if not p.piece.startswith("<0x")]
    assert len(pieces) == len(ids) - 1 and all(begins[k] == at for k, at in known)


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_compiled_map_equals_the_library_s(rule):
    """A rule set with replacements, composed characters and removed spaces."""
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=False, remove_extra_whitespaces=True, escape_whitespaces=False)
    encoder = Encoder.__new__(Encoder)
    from sentencepiece import sentencepiece_model_pb2 as model_pb2

    from journey.llm.subwords import CharacterMap

    proto = model_pb2.ModelProto()
    proto.ParseFromString(library.serialized_model_proto())
    encoder.spec, encoder.map = proto.normalizer_spec, CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    for text in ("  ＡＢＣ ½ ﬁne  été　Ω ①  ", "plain", "ｶﾞ ㍿ x­Y", "", "   "):
        normal, places = encoder.normalised(text.encode())
        assert normal.decode() == library.normalize(text)
        assert len(places) == len(normal) + 1 and (np.diff(places) >= 0).all()
