"""Column expressions for parsing friend lists.

A user's friends arrive as one text of ids joined by commas (usually ``", "``), or as the
word ``None`` when the user has none. The parsing rules are deliberately literal:

* split on every bare comma, keeping empty tokens (``"a,"`` gives ``["a", ""]``);
* drop a token only when it is exactly ``None`` *before* trimming, so ``"a,None"`` loses
  it while ``"a, None"`` keeps a friend called ``None``;
* trim leading and trailing spaces (spaces only, not tabs) from the surviving tokens.

All of these are built-in expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker a friend list uses for "no friends".
NO_FRIENDS_MARKER = "None"


def split_friends(friends: Column) -> Column:
    """The friend text split on every comma; tokens untrimmed and empty tokens kept."""
    return F.split(friends, ",", -1)


def trim_spaces(token: Column) -> Column:
    """Strip leading and trailing space characters only (tabs and other blanks stay)."""
    return F.trim(token)


def keep_token(token: Column) -> Column:
    """A raw token survives unless it is exactly the no-friends marker."""
    return token != F.lit(NO_FRIENDS_MARKER)


def parsed_friends(raw_tokens: Column) -> Column:
    """Raw tokens to friend ids: marker tokens dropped first, then spaces trimmed."""
    return F.transform(F.filter(raw_tokens, keep_token), trim_spaces)
