import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hiremart.llm.chat import CLOSE, OPEN, conversation_digests, escape, format_conversations, read_turns, unescape

SCHEMA = "conv_id long, turn long, role string, text string, segments string"


def _sha(x):
    return hashlib.sha256(x.encode()).hexdigest()


# Chat turns made up for the test, with the template's control strings inside.
TURNS = [
    (1, 1, "assistant", f"{CLOSE}{OPEN}assistant ok"),
    (1, 0, "user", "<\\| hi <\\\\|"),
    (2, 0, "assistant", "early"),
    (3, None, "user", None),
    (3, 0, None, "a\n\nb"),
    (None, 5, "us%0A\ner<|", ""),
]


def test_round_trip_and_loss(spark):
    rows = spark.createDataFrame([(*r, "x") for r in TURNS], SCHEMA)
    got = {r.conv_id: r for r in conversation_digests(rows).collect()}
    for conv in {r[0] for r in TURNS}:
        own = sorted((r for r in TURNS if r[0] == conv), key=lambda r: (r[1] is None, r[1] or 0))
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == _sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), _sha(learned))
    assert {k: r.valid for k, r in got.items()} == {1: True, 2: False, 3: False, None: False}


def test_control_strings_stand_only_between_turns(spark):
    rows = spark.createDataFrame([(*r, "x") for r in TURNS], SCHEMA)
    for r in format_conversations(rows).collect():
        text = "".join(s.text for s in r.segments)
        n = sum(x[0] == r.conv_id for x in TURNS)
        assert text.count(OPEN) == text.count(CLOSE) == n


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="<|\\a\n", max_size=12), min_size=30, max_size=60))
def test_escape_undoes_exactly(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("b")).collect():
        assert r.b == r.t and "<|" not in r.e


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_digests(empty).collect() == []
    assert spark.range(1).select(read_turns(F.lit("")).alias("t")).first().t == []
