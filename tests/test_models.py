"""Model projections: the holdout split is repeatable, and the models beat a per-player mean."""

from dataclasses import replace

import numpy as np
from gridcast.operators import lookback


def test_receiver_depth_uses_earlier_games_only(spark):
    games = spark.createDataFrame([(g, 1) for g in (1, 2, 3)], "game_id long, team_id long")
    players = spark.createDataFrame([(7, "WR"), (8, "WR"), (9, "QB")], "player_id long, position_abbreviation string")
    # Player 8 leads only in game 2, so its rank changes in game 3.
    yards = spark.createDataFrame([(1, 1, 7, 50), (1, 1, 8, 10), (1, 1, 9, 99), (2, 1, 7, 0), (2, 1, 8, 90), (3, 1, 7, 900)],
                                  "game_id long, team_id long, player_id long, receive_yards int")
    found = {(r.game_id, r.player_id): r.depth for r in lookback.receiver_depth(games, games, yards, players).collect()}
    assert found == {(2, 7): 1, (2, 8): 2, (3, 8): 1, (3, 7): 2}
    last = {(r.game_id, r.player_id): r.yards for r in lookback.receiver_depth(games, games, yards, players, n=1).collect()}
    assert last == {(2, 7): 50, (2, 8): 10, (3, 7): 0, (3, 8): 90}
