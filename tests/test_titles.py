from playhead.operators.titles import resolve_title_variants
from playhead.plans.audience import top_songs_across_editions
from tests.builders import make_df, write_landed_tables, play
from tests.comparison import collect_rows

# Maps each synthetic song (artist, title, duration) to its expected canonical title.
EXPECTED_SONG_TITLES = {
    ("Pia", "Café Nights", 200): "Café Nights",
    ("PIA ", " cafe  nights!", 200): "Café Nights",
    ("Pia", "Cafe\u0301 Nights", None): "Café Nights",
    ("Pia", "Café Nights (Live at the Pier)", 260): "Café Nights",
    ("Pia", "Café Nights [feat. Bo] - 2011 Remaster", 201): "Café Nights",
    ("Pia", "Café Nigts", 200): "Café Nights",
    ("Pia", "Café Lights", 185): "Café Lights",
    ("Pia", "Café Nights - Dawn", 200): "Café Nights - Dawn",
    ("Pia", "Café Nights - Dawn - Live", 230): "Café Nights - Dawn",
    ("Pia", "Café Nights (Alive Again)", 90): "Café Nights (Alive Again)",
    ("Pia", "Nocturne 1", 100): "Nocturne 1",
    ("Pia", "Nocturne 2", 100): "Nocturne 2",
    ("Pia", "(Live)", 100): "(Live)",
    ("Pia", "...", 100): "...",
    ("Pia", "?", 100): "?",
    ("Pia", "", 100): "",
    ("Quin", "CAFE NIGHTS", 200): "CAFE NIGHTS",
}


def test_song_spellings_and_editions_resolve_to_canonical_title(spark):
    plays = [
        play(0, artist=artist, title=title, duration=duration)
        for artist, title, duration in EXPECTED_SONG_TITLES
    ]
    plays += (
        [plays[0]] * 2
        + [plays[3]] * 9
        + [play(0, artist=None), play(0, artist="Pia", title=None)]
    )
    resolved = collect_rows(
        resolve_title_variants(make_df(spark, plays)),
        "title",
        "canonical_title",
        "total_samples",
    )
    assert {title: canonical for title, canonical, _ in resolved} == {
        song[1]: name for song, name in EXPECTED_SONG_TITLES.items()
    }
    assert {
        total for _, canonical, total in resolved if canonical == "Café Nights"
    } == {17}


def test_series_are_resolved_separately_from_songs(spark):
    names = [
        "Salt & Stone",
        "Salt & Stone",
        "salt and stone",
        "Salt & Stone (Extended Edition)",
        "Salt & Stine",
    ]
    plays = [play(0, series_name=name, season=1, episode=1) for name in names]
    plays.append(play(0, artist="Pia", title="SALT & STONE"))
    resolved = collect_rows(
        resolve_title_variants(make_df(spark, plays)),
        "kind",
        "canonical_title",
        "num_variants",
    )
    assert sorted(resolved) == [("series", "Salt & Stone", 4)] * 4 + [
        ("song", "SALT & STONE", 1)
    ]


def test_top_songs_counts_editions_as_one_song(spark, tmp_path):
    titles = ["Tide", "tide", "Tide (Live)", "Ember", "Ember", None]
    plays = [
        play(60 * hour, artist="Pia", title=title) for hour, title in enumerate(titles)
    ]
    top_songs_df = top_songs_across_editions(
        spark, write_landed_tables(tmp_path, plays=plays)
    )
    assert collect_rows(top_songs_df, "title", "play_count") == [
        ("Tide", 3),
        ("Ember", 2),
        (None, 1),
    ]


def test_unrelated_titles_do_not_affect_variant_group(spark):
    variants = ["Salt and Stone"] * 2 + [
        "Salt and Stine",
        "Salt and Stoone",
        "Salt and Sotne",
        "Sal and Stone",
    ]
    unrelated = ["Wind and Water"] * 9 + ["Salt and Stone II", "Salt and Stone III"]
    plays = [
        play(0, series_name=name, season=1, episode=1) for name in variants + unrelated
    ]
    resolved = dict(
        collect_rows(
            resolve_title_variants(make_df(spark, plays)), "title", "canonical_title"
        )
    )
    assert resolved == dict.fromkeys(variants, "Salt and Stone") | dict(
        zip(unrelated, unrelated)
    )


def test_typos_in_short_titles_match_only_within_same_recording(spark):
    # The titles and their misspellings are synthetic test data.
    canonical_titles = dict.fromkeys(
        ["Tide", "Tiide", "Tde", "Tode", "Tdie"], "Tide"
    ) | {"Go": "Go", "Og": "Go"}
    canonical_titles |= {"Embers": "Embers", "Embrs": "Embers", "A": "A", "B": "B"}
    plays = [
        play(0, artist="Pia", title=title, duration=200)
        for title in [*canonical_titles, *canonical_titles.values()]
    ]
    plays += [
        play(0, artist="Pia", title="Ride", duration=185),
        play(0, artist="Quin", title="Side", duration=200),
    ]
    plays += [
        play(0, series_name=name, season=1, episode=1)
        for name in ["Moor", "Moor", "Mor"]
    ]
    plays.append(play(0, series_name="Moon", season=1, episode=2))
    resolved = dict(
        collect_rows(
            resolve_title_variants(make_df(spark, plays)), "title", "canonical_title"
        )
    )
    assert resolved == canonical_titles | {
        "Ride": "Ride",
        "Side": "Side",
        "Moor": "Moor",
        "Mor": "Moor",
        "Moon": "Moon",
    }
