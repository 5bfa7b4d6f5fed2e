"""Name cleaning: encoding repair, accent folding and matching keys."""

from playvalue.functions.names import clean_text, key_of, plain_key
from playvalue.operators import identity


def test_accent_is_folded():
    assert clean_text("Jokić") == "Jokic"


def test_cp1252_double_encoding_is_repaired():
    assert clean_text("JokiÄ‡") == "Jokic"


def test_latin1_double_encoding_is_repaired():
    assert clean_text("JokiÄ\u0087") == "Jokic"


def test_mixed_double_encoding_keeps_text():
    # made-up spelling damaged by both codecs at once: neither repair applies
    assert key_of(clean_text("DonÄ\u008diÄ‡")) == "donaia"


def test_lossy_name_key():
    assert key_of(clean_text("Joki?")) == "joki"


def test_extra_folds_and_whitespace():
    assert clean_text("\t Łukasz Øster Groß  ") == "Lukasz Oster Gross"
    assert key_of(clean_text("  ")) == ""


def test_plain_key_skips_repair():
    assert plain_key("JokiÄ‡") != "jokic"
    assert plain_key("Nikola Jokić") == "nikolajokic"


def test_aliases_first_spelling_wins_and_collisions_reported(spark):
    # made-up name sheets: two files, a padding line, and one spelling given to two players
    rows = [
        ("names_2020.csv", 0, "A One", "A One", "A ONE", "Alpha One"),
        ("names_2020.csv", 1, "", "", "", "   "),
        ("names_2021.csv", 0, "Shared", "Shared", None, "Beta Two"),
        ("names_2021.csv", 1, "Shared", "X", None, "Gamma Three"),
    ]
    sheets = spark.createDataFrame(
        rows, "file_name string, row_no bigint, bbi_name string, pbp_name string, "
              "synergy_name string, nba_name string")
    aliases = {(r.source, r.source_key): r.player_key
               for r in identity.build_aliases(sheets).collect()}
    assert aliases[("bbi", "shared")] == "betatwo"
    assert aliases[("nba", "alphaone")] == "alphaone"
    assert ("syn", "aone") in aliases
    collisions = identity.alias_collisions(sheets).collect()
    assert [(c.source, c.source_key, c.player_keys) for c in collisions] == [
        ("bbi", "shared", ["betatwo", "gammathree"])]


def test_name_sheets_read_by_own_header(spark, tmp_path):
    from playvalue.sources.name_sheets import read_name_sheets
    folder = tmp_path / "sheets"
    folder.mkdir()
    # made-up sheets: a four-column UTF-8 file with a byte-order mark and a padding line,
    # and a three-column cp1252 file whose columns come in another order
    (folder / "names_2020.csv").write_bytes(
        "﻿BBI Names,PBP stats names,Synergy names,NBA Names\n"
        "Nikola Jokic,N. Jokic,NIKOLA JOKIC,Nikola Jokić\n,,,\n".encode("utf-8"))
    (folder / "names_2024.csv").write_bytes(
        "NBA Names,BBI Names,PBP stats names\nJosé Alvarado,Jose Alvarado,J. Alvarado\n"
        .encode("cp1252"))
    rows = sorted(read_name_sheets(spark, str(folder)).collect(),
                  key=lambda r: (r.file_name, r.row_no))
    assert [(r.file_name, r.row_no) for r in rows] == [
        ("names_2020.csv", 0), ("names_2020.csv", 1), ("names_2024.csv", 0)]
    assert rows[0].nba_name == "Nikola Jokić" and rows[0].synergy_name == "NIKOLA JOKIC"
    assert rows[1].nba_name == ""
    assert rows[2].nba_name == "José Alvarado" and rows[2].bbi_name == "Jose Alvarado"
    assert rows[2].synergy_name is None
