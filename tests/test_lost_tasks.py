"""Task retries must not change results, even if row order differs between attempts. Names are synthetic."""

from collections import Counter, namedtuple

from inkmask import Lexicon, Redactor
from inkmask.sources.outputs import Output, replace_outputs
from tests.support import naive
from tests.support.lost_tasks import reorder_per_attempt, run_with_task_failures

Entry = namedtuple("Entry", "term label tier")
ENTRIES = [
    Entry("Ann Lee", "PERSON", 1),
    Entry("Bob", "PERSON", 2),
    Entry("Eve", "PERSON", 3),
]
TEXTS = [
    f"{'x ' * shift}{text}"
    for shift in range(30)
    for text in ("met Ann Lee", "nothing here", "BOB, Dear Eve")
]


def redact_and_store(spark, folder):
    lexicon = Lexicon(
        spark.createDataFrame(
            map(tuple, ENTRIES), "term STRING, label STRING, tier INT"
        ),
        0,
    )
    docs_df = reorder_per_attempt(
        spark.createDataFrame([(text,) for text in 2 * TEXTS], "text STRING")
    )
    redacted_df = (
        Redactor.from_lexicon(lexicon).redact(docs_df).select("text", "redacted")
    )
    [stored_df] = replace_outputs(
        Output(redacted_df, f"{folder}/redacted"), few_files=0
    )
    return Counter(map(tuple, stored_df.collect()))


def test_unkeyed_rows_are_redacted_correctly_and_written_once_after_retries(tmp_path):
    row_counts, n_failed_tasks = run_with_task_failures(redact_and_store, tmp_path)
    reference = naive.ReferenceRedactor(ENTRIES)
    assert row_counts == {(text, reference.run(text).redacted): 2 for text in TEXTS}
    assert n_failed_tasks >= 8
