"""Reading questionnaire answers: multi-select items, yes or no, and the time of submission."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, as_column

# How the form words its answers: every yes begins with the first, and no is exactly the second.
YES = "Sì"
NO = "No"

# The form's time stamp, dd/MM/yyyy HH:mm:ss.
_SUBMISSION_TIME_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:[0-5]\d\z"


def split_values(text: ColumnOrName, delimiter: str = ",") -> Column:
    """The pieces between the delimiters, exactly as written. Null gives null, and the empty text no piece."""
    text = as_column(text)
    return F.when(text == "", F.array()).otherwise(F.split(text, re.escape(delimiter)))


def split_items(
    answer: ColumnOrName, default: str | None = None, delimiter: str = ","
) -> Column:
    """The trimmed pieces of a multi-select answer, empty ones included.

    A null or empty answer has no piece and gives just `default`, if there is one. An answer of
    spaces does have one piece, the empty text.
    """
    answer = as_column(answer)
    pieces = F.transform(split_values(answer, delimiter), lambda piece: F.trim(piece))
    unanswered = F.array() if default is None else F.array(F.lit(default))
    return F.when(answer != "", pieces).otherwise(unanswered)


def selected_items(answer: ColumnOrName, delimiter: str = ",") -> Column:
    """The distinct non-empty items of a multi-select answer, sorted."""
    return F.sort_array(
        F.array_distinct(F.array_remove(split_items(answer, delimiter=delimiter), ""))
    )


def single_item(answer: ColumnOrName, default: str) -> Column:
    """The only item of a multi-select answer: `default` if unanswered, null unless there is just one."""
    items = F.array_distinct(F.array_remove(split_items(answer, default), ""))
    return F.when(F.size(items) == 1, F.get(items, 0))


def parse_yes_no(answer: ColumnOrName) -> Column:
    """True for yes, false for no, and null for a refusal or anything else."""
    answer = as_column(answer)
    return F.when(answer.startswith(YES), True).when(answer == NO, False)


def parse_submission_time(text: ColumnOrName) -> Column:
    """The form's time stamp without a zone, or null unless it is exactly a real date and time.

    It is cast from ISO order because the pattern parsers either raise on a bad value or move a
    time that the session's zone skips.
    """
    text = as_column(text)
    day = F.concat_ws(
        "-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)
    )
    iso = F.concat(day, F.substring(text, 11, 9))
    return F.when(text.rlike(_SUBMISSION_TIME_PATTERN), iso.try_cast("timestamp_ntz"))
