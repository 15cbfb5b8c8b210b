"""Column-expression helpers shared by the operators."""

from scorelens.functions.labels import LABELS, clean_label
from scorelens.functions.scores import (
    PASS_MARK, SUBJECTS, parse_score, score_column, score_issue,
)
from scorelens.functions.dates import parse_sat_on, parse_student_ref

__all__ = [
    "LABELS", "clean_label", "PASS_MARK", "SUBJECTS", "parse_score",
    "score_column", "score_issue", "parse_sat_on", "parse_student_ref",
]
