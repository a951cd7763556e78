"""Find and mask personal data in large collections of text with Apache Spark."""

import sys

from pyspark import cloudpickle

from inkmask.functions.patterns import Rule
from inkmask.labels import labels_for
from inkmask.operators.file_jobs import redact_files
from inkmask.operators.inference import ModelRecognizer
from inkmask.operators.lexicon import Lexicon
from inkmask.operators.phrase_table import PhraseTable
from inkmask.operators.pretrained import OnnxModel
from inkmask.operators.redactor import Redactor
from inkmask.sources.tables import KeyedTable, Table

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "KeyedTable",
    "Lexicon",
    "ModelRecognizer",
    "OnnxModel",
    "PhraseTable",
    "Redactor",
    "Rule",
    "Table",
    "labels_for",
    "redact_files",
]
