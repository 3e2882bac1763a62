"""Line-first cleaning: drop lines that read like menus or boilerplate, then judge what is left.

Everything is an expression over built-in functions, so a document is cleaned
where it is read and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word boundaries: the space and the control characters from tab to carriage return.
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# What notices say that repeat from page to page, in lower case, by language.
BOILERPLATE = ("©", "javascript", "all rights reserved", "terms of use", "terms of service", "privacy policy",
               "cookie policy", "uses cookies", "(c) copyright", "powered by", "sign up for our newsletter",
               "subscribe to our", "licensed under", "released under the",
               "alle rechte vorbehalten", "datenschutzerklärung", "verwendet cookies",
               "tous droits réservés", "politique de confidentialité", "utilise des cookies",
               "todos los derechos reservados", "política de privacidad", "utiliza cookies",
               "版权所有", "隐私政策", "सर्वाधिकार सुरक्षित", "गोपनीयता नीति", "جميع الحقوق محفوظة")
_NOTICE = "|".join(p.replace("(", r"\(").replace(")", r"\)") for p in BOILERPLATE)
# Menu separators between short labels.
NAVIGATION = r"[ \u3000](?:\||｜|»|›|>|·|•|/)[ \u3000]"
# Marks that end a sentence or close what was said, in any of the common scripts.
END_OF_SENTENCE = r"[.!?…:;\"'”’»)\]。！？；：」』）｡।॥؟۔؛։።]\s*$"
# Running text is this long in characters, even where a script puts no space between words.
LONG_LINE = 40


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """Words inside runs of three that occur twice or more in the text, the first time included.

    Runs are compared by a 64-bit hash: sorting (hash, position) pairs brings
    equal runs together, which keeps long texts cheap.
    """
    def in_runs(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(w) - 2), lambda i: F.struct(
            F.xxhash64(F.get(w, i - 1), F.get(w, i), F.get(w, i + 1)).alias("h"), i.alias("i")))
        return _bound(F.sort_array(runs), lambda s: _bound(
            F.transform(F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"])
                                 | (x["h"] == F.get(s, k + 1)["h"])), lambda x: x["i"]),
            lambda p: F.size(F.array_distinct(F.concat(p, F.transform(p, lambda i: i + 1),
                                                       F.transform(p, lambda i: i + 2))))))
    return F.when(F.size(words) < 3, 0).otherwise(in_runs(words))


def _keep_line(line: Column) -> Column:
    """A blank line stays; others need a sentence's end or length, and no menu, clutter or notice."""
    cluttered = (F.length(line) - F.length(F.translate(line, SYMBOLS, ""))) * 10 > F.length(line)

    def keep(n: Column) -> Column:
        sentence = (n >= 8) | F.rlike(line, F.lit(END_OF_SENTENCE)) | (F.length(line) >= LONG_LINE) & (n <= 2)
        menu = F.regexp_count(line, F.lit(NAVIGATION)) * 4 >= n
        notice = (n <= 30) & F.rlike(F.lower(line), F.lit(_NOTICE))
        return sentence & ~cluttered & ~menu & ~notice

    return (F.trim(line) == "") | _bound(F.size(_words(line)), keep)


def judge_lines(docs: DataFrame, text_col: str = "text", min_words: int = 50, max_repeated: float = 0.5,
                max_lost: float = 0.5) -> DataFrame:
    """Each document with its measures, the text left after line rules, and a verdict.

    Returns ``row`` (the document's columns), ``cleaned``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (too short, or mostly repeated) and ``kept`` (also not more
    than ``max_lost`` of the text lost to the line rules).  A null text has no
    words and fails; its ``cleaned`` is empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    solid = F.translate("text", SPACE, "")
    full_lines = F.filter("lines", lambda x: F.translate(x, SPACE, "") != "")
    measured = (docs.select(F.struct("*").alias("row"), text.alias("text"))
                .withColumn("words", _words(F.col("text"))).withColumn("lines", F.split("text", "\n"))
                .select("row", "text", "lines", F.size("words").cast("long").alias("n_words"),
                        F.length(solid).cast("long").alias("word_chars"),
                        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long")
                        .alias("n_symbols"),
                        _bound(full_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
                        .alias("n_dup_lines"),
                        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
                        F.array_join(F.filter("lines", _keep_line), "\n").alias("cleaned")))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.length(F.translate("cleaned", SPACE, "")) >= (1 - max_lost) * F.col("word_chars")
    return measured.select("row", "cleaned", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           "n_repeat_words", failed.alias("base_failed"), (~failed & left).alias("kept"))
