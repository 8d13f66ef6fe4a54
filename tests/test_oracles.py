"""Each job against its DuckDB reference SQL over the same tables."""

from __future__ import annotations

import pytest

from gamestream.plans import dashboard, feeds, lifecycle, messages, model, player_studies, players
from tests.compare import assert_same
from tests.conftest import duck, tables_dir

CASES = [
    (lifecycle.watchlist, lifecycle.WATCHLIST_SQL),
    (lifecycle.watched_exports, lifecycle.WATCHED_EXPORTS_SQL),
    (lifecycle.live_records, lifecycle.LIVE_RECORDS_SQL),
    (lifecycle.ended_records, lifecycle.ENDED_RECORDS_SQL),
    (lifecycle.pending_games, lifecycle.PENDING_GAMES_SQL),
    (lifecycle.pending_counts, lifecycle.PENDING_COUNTS_SQL),
    (lifecycle.lookup_batches, lifecycle.LOOKUP_BATCHES_SQL),
    (lifecycle.game_durations, lifecycle.GAME_DURATIONS_SQL),
    (lifecycle.daily_channel_summary, lifecycle.DAILY_CHANNEL_SUMMARY_SQL),
    (lifecycle.anonymous_side_games, lifecycle.ANONYMOUS_SIDE_GAMES_SQL),
    (lifecycle.watchlist_size_history, lifecycle.WATCHLIST_SIZE_HISTORY_SQL),
    (lifecycle.daily_load, lifecycle.DAILY_LOAD_SQL),
    (feeds.flatten_games, feeds.FLATTEN_GAMES_SQL),
    (feeds.dedupe_feed_rows, feeds.DEDUPE_FEED_ROWS_SQL),
    (feeds.late_arrivals, feeds.LATE_ARRIVALS_SQL),
    (feeds.feed_mismatches, feeds.FEED_MISMATCHES_SQL),
    (feeds.explode_ndjson, feeds.EXPLODE_NDJSON_SQL),
    (players.opening_outcomes, players.OPENING_OUTCOMES_SQL),
    (players.openings_by_rating_band, players.OPENINGS_BY_RATING_BAND_SQL),
    (players.rating_gap_outcomes, players.RATING_GAP_OUTCOMES_SQL),
    (players.status_breakdown, players.STATUS_BREAKDOWN_SQL),
    (players.player_records, players.PLAYER_RECORDS_SQL),
    (players.top_players_by_wins, players.TOP_PLAYERS_BY_WINS_SQL),
    (players.head_to_head, players.HEAD_TO_HEAD_SQL),
    (players.biggest_upsets, players.BIGGEST_UPSETS_SQL),
    (players.player_latest_rating, players.PLAYER_LATEST_RATING_SQL),
    (players.player_rating_change, players.PLAYER_RATING_CHANGE_SQL),
    (players.player_win_streaks, players.PLAYER_WIN_STREAKS_SQL),
    (players.player_sessions, players.PLAYER_SESSIONS_SQL),
    (players.live_games_per_window, players.LIVE_GAMES_PER_WINDOW_SQL),
    (dashboard.top_openings, dashboard.TOP_OPENINGS_SQL),
    (dashboard.winner_counts, dashboard.WINNER_COUNTS_SQL),
    (dashboard.top_terms_other, dashboard.TOP_TERMS_OTHER_SQL),
    (dashboard.white_rating_histogram, dashboard.WHITE_RATING_HISTOGRAM_SQL),
    (dashboard.black_rating_histogram, dashboard.BLACK_RATING_HISTOGRAM_SQL),
    (dashboard.histogram_gap_fill, dashboard.HISTOGRAM_GAP_FILL_SQL),
    (dashboard.decode_predictions, dashboard.DECODE_PREDICTIONS_SQL),
    (dashboard.predicted_vs_actual, dashboard.PREDICTED_VS_ACTUAL_SQL),
    (dashboard.live_prediction_accuracy, dashboard.LIVE_PREDICTION_ACCURACY_SQL),
    (lifecycle.channel_overlap, lifecycle.CHANNEL_OVERLAP_SQL),
    (players.opening_share_trend, players.OPENING_SHARE_TREND_SQL),
    (players.player_repertoire, players.PLAYER_REPERTOIRE_SQL),
    (player_studies.results_cube, player_studies.RESULTS_CUBE_SQL),
    (player_studies.rating_at_game_start, player_studies.RATING_AT_GAME_START_SQL),
    (player_studies.player_triangles, player_studies.PLAYER_TRIANGLES_SQL),
    (player_studies.similar_repertoires, player_studies.SIMILAR_REPERTOIRES_SQL),
    (messages.dedupe_messages, messages.DEDUPE_MESSAGES_SQL),
    (messages.route_topics, messages.ROUTE_TOPICS_SQL),
    (model.train_test_split, model.TRAIN_TEST_SPLIT_SQL),
    (model.scan_training_csv, model.SCAN_TRAINING_CSV_SQL),
    (model.retrain_on_new_results, model.RETRAIN_ON_NEW_RESULTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    con = duck(scale)
    assert_same(job(spark, tables_dir(scale)), con, sql)
