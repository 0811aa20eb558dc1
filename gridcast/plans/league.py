"""The derived tables of one league service, built lazily from its raw feeds.

`League` wires the operators together in dependency order. Every property is a lazy
DataFrame, built once per instance, so a job that needs several tables shares one plan per
table and Spark reuses identical exchanges. Nothing is computed until an action or a write.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import boxscores, ingest, lineups, projections, salaries, schedule, stats, status
from gridcast.rules import LOOKBACK_GAMES, OFFENSIVE_TABLES
from gridcast.operators.lookback import lookback_slots
from gridcast.session import run_folder, use_small_partitions
from gridcast.sources.sinks import replace_groups
from gridcast.sources.feeds import FeedSet
from gridcast.sources.store import TableStore


class League:
    """Derived tables of a feed set.

    With `write_tables` (the default) each table that many later plans read (stored games,
    loaded responses, wide statistics, team games, statuses, projections, dated salaries,
    pools, lineups) is written once as Parquet below the session's checkpoint folder and read
    back: later plans start from the stored table instead of repeating its whole lineage, and a
    lost executor costs a task, not the tables before it. Tables read by a single plan (one stat
    category, rosters, players, teams, salaries) stay inline in that plan.
    """

    def __init__(self, feeds: FeedSet, lookback: int = LOOKBACK_GAMES, write_tables: bool = True,
                 previous: str | TableStore | None = None):
        self.feeds = feeds
        self.spark: SparkSession = feeds.spark
        self.lookback = lookback
        self.write_tables = write_tables
        self.previous = previous
        self._folder: str | None = None
        use_small_partitions(self.spark, feeds.boxscore_feed if feeds.holds("boxscore_feed") else None)

    def _previous(self, name: str) -> DataFrame:
        if isinstance(self.previous, TableStore):
            return self.previous.read(name)
        return self.spark.read.parquet(f"{self.previous}/{name}")

    def _reloaded(self, name: str, fresh: DataFrame) -> DataFrame:
        """A table of the earlier run with the rows of newly loaded games in place of their old ones."""
        return self._stored(name, replace_groups(self._previous(name), fresh, self.new_responses.select("game_id")))

    @property
    def folder(self) -> str:
        """Where this league's tables are stored (one fresh folder per instance)."""
        if self._folder is None:
            self._folder = run_folder(self.spark, "tables")
        return self._folder

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        if not self.write_tables:
            return df
        path = f"{self.folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    @classmethod
    def open(cls, spark: SparkSession, folder: str, **kwargs) -> "League":
        """The league of the feeds in `folder`; `previous` names the tables of an earlier run."""
        return cls(FeedSet(spark, folder), **kwargs)

    # ---- base tables
    @cached_property
    def teams(self) -> DataFrame:
        return ingest.load_teams(self.feeds.team_feed)

    @cached_property
    def players(self) -> DataFrame:
        return ingest.load_players(self.feeds.player_feed)

    @cached_property
    def games_as_loaded(self) -> DataFrame:
        return ingest.load_games(self.feeds.game_feed)

    @cached_property
    def games(self) -> DataFrame:
        """Stored games with results applied."""
        return self._stored("games", ingest.finalize_games(self.games_as_loaded, self.feeds.game_feed))

    @cached_property
    def leagues(self) -> DataFrame:
        return self.feeds.leagues

    # ---- box scores
    @cached_property
    def loaded_boxscores(self) -> DataFrame:
        """(game_id, fetched_at) of the response loaded for each Final game."""
        if self.previous is None:
            return self._stored("chosen_responses", self.new_responses)
        return self._stored("chosen_responses", replace_groups(
            self._previous("loaded_responses"), self.new_responses, self.new_responses.select("game_id")))

    @cached_property
    def new_responses(self) -> DataFrame:
        """Responses to load in this run: all of them, or those of games not loaded before or from a later response."""
        chosen = boxscores.loaded_responses(self.feeds.boxscore_feed, self.games)
        if self.previous is None:
            return chosen
        return self._stored("new_responses", boxscores.not_yet_loaded(chosen, self._previous("loaded_responses")))

    @cached_property
    def pending_boxscores(self) -> DataFrame:
        return boxscores.pending_boxscores(self.games, self.feeds.boxscore_feed)

    def stat_table(self, table: str) -> DataFrame:
        """One of the six stat tables, built and stored on first use."""
        if table not in self._stat_tables:
            if self.previous is None:
                lines = boxscores.stat_lines(self.feeds.boxscore_feed, self.loaded_boxscores, table)
            else:
                lines = self._reloaded(table, boxscores.stat_lines(self.feeds.boxscore_feed, self.new_responses, table))
            self._stat_tables[table] = lines
        return self._stat_tables[table]

    def use_stat_table(self, table: str, lines: DataFrame) -> None:
        """Takes a stat table that is stored already."""
        self._stat_tables[table] = lines

    @cached_property
    def _stat_tables(self) -> dict[str, DataFrame]:
        return {}

    @cached_property
    def offensive_tables(self) -> dict[str, DataFrame]:
        return {t: self.stat_table(t) for t in OFFENSIVE_TABLES}

    @cached_property
    def rosters(self) -> DataFrame:
        if self.previous is None:
            return boxscores.roster_statuses(self.feeds.boxscore_feed, self.loaded_boxscores)
        return self._reloaded("rosters", boxscores.roster_statuses(self.feeds.boxscore_feed, self.new_responses))

    # ---- wide statistics and points
    @cached_property
    def offense_keys(self) -> DataFrame:
        return stats.offense_keys(self.offensive_tables)

    @cached_property
    def offensive_player_stats(self) -> DataFrame:
        """The wide offensive table with actual fantasy points."""
        if self.previous is None:
            return self._stored("offensive_player_stats", self._wide(self.offensive_tables))
        return self._reloaded("offensive_player_stats", self.new_offense)

    @cached_property
    def new_offense(self) -> DataFrame:
        """The wide offensive rows of the games loaded in this run."""
        games = self.new_responses.select("game_id")
        return self._wide({t: lines.join(games, "game_id", "left_semi") for t, lines in self.offensive_tables.items()})

    @staticmethod
    def _wide(tables: dict[str, DataFrame]) -> DataFrame:
        return stats.with_actual_points(stats.offensive_player_stats(tables))

    @cached_property
    def later_responses(self) -> DataFrame:
        """(game_id, fetched_at) of each loaded game's latest box score, where one came after the loaded one."""
        loaded = self.loaded_boxscores.select("game_id", F.col("fetched_at").alias("_loaded_at"))
        return self._stored("later_responses", self.feeds.boxscore_feed.filter(F.col("boxscore").isNotNull())
                            .groupBy("game_id").agg(F.max("fetched_at").alias("fetched_at"))
                            .join(loaded, "game_id").filter(F.col("fetched_at") > F.col("_loaded_at")).drop("_loaded_at"))

    @cached_property
    def corrected_points(self) -> DataFrame:
        """Actual fantasy points by the latest box score of the games that have a later one."""
        tables = {t: boxscores.stat_lines(self.feeds.boxscore_feed, self.later_responses, t) for t in OFFENSIVE_TABLES}
        return stats.with_actual_points(stats.offensive_player_stats(tables))

    @cached_property
    def defense_keys(self) -> DataFrame:
        return stats.defense_keys(self.games)

    @cached_property
    def defensive_team_stats(self) -> DataFrame:
        return stats.defensive_team_stats(self.defense_keys, self.offensive_player_stats)

    @cached_property
    def actual_defense_points(self) -> DataFrame:
        return stats.actual_defense_points(self.defensive_team_stats, self.stat_table("defensive_player_stats"))

    # ---- schedule and statuses
    @cached_property
    def next_slate(self) -> DataFrame:
        return schedule.next_slate(self.games)

    @cached_property
    def upcoming_games(self) -> DataFrame:
        return schedule.upcoming_games(self.games, self.next_slate)

    @cached_property
    def team_games(self) -> DataFrame:
        return self._stored("team_games", schedule.team_games(self.games, self.upcoming_games, self.lookback))

    @cached_property
    def upcoming_team_games(self) -> DataFrame:
        return self.team_games.join(self.upcoming_games.select("game_id"), "game_id", "left_semi")

    @cached_property
    def game_player_status(self) -> DataFrame:
        if self.previous is None:
            return self._stored("game_player_status", status.game_player_status(
                self.rosters, self.loaded_boxscores, self.offensive_player_stats, self.team_games, self.lookback))
        return self._stored("game_player_status",
                            replace_groups(self._previous("game_player_status"), *self.changed_statuses))

    @cached_property
    def changed_statuses(self) -> tuple[DataFrame, DataFrame]:
        """(statuses, games) of the games whose statuses this run can change.

        Those are newly loaded games, loaded games whose lookback window holds one, and games whose window moved
        because a late result entered the schedule.
        """
        new_games = self.new_responses.select("game_id")
        new_team_games = self.team_games.join(new_games, "game_id", "left_semi").select("game_id", "team_id")
        seeing = (lookback_slots(self.team_games, new_team_games, self.lookback)
                  .select(F.col("target_game_id").alias("game_id")))
        before = self._previous("team_games").select("game_id", "team_id", F.col("prev_game_id").alias("_before"))
        moved = (self.team_games.join(before, ["game_id", "team_id"], "left")
                 .filter(~F.col("prev_game_id").eqNullSafe(F.col("_before"))).select("game_id"))
        affected = (new_games.unionByName(seeing).unionByName(moved).distinct()
                    .join(self.loaded_boxscores.select("game_id"), "game_id", "left_semi"))
        affected = self._stored("changed_status_games", affected)
        fresh = status.game_player_status(self.rosters.join(affected, "game_id", "left_semi"), affected,
                                          self.offensive_player_stats, self.team_games, self.lookback)
        return fresh, affected

    @cached_property
    def latest_game_per_team(self) -> DataFrame:
        return schedule.latest_game_per_team(self.game_player_status)

    @cached_property
    def recent_team_games(self) -> DataFrame:
        """(game_id, team_id) of each team's latest game and of all games that its upcoming games look back at.

        Projections need only these. They are few, so the long tables are cut down to them before any other join.
        """
        keys = ["game_id", "team_id"]
        played = self.game_player_status.select(*keys).unionByName(self.offensive_player_stats.select(*keys))
        upcoming = self.upcoming_team_games.select(F.col("game_id").alias("target_game_id"), "team_id")
        seen = (lookback_slots(self.team_games, played, self.lookback)
                .join(upcoming, ["target_game_id", "team_id"], "left_semi").select(*keys))
        return self._stored("recent_team_games", seen.unionByName(self.latest_game_per_team.select(*keys)).distinct())

    def _recent(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.recent_team_games, ["game_id", "team_id"], "left_semi")

    @cached_property
    def projected_statuses(self) -> DataFrame:
        return self._stored("projected_statuses", status.project_player_statuses(
            self._recent(self.game_player_status), self.latest_game_per_team, self.upcoming_team_games, self.team_games,
            self.players, self.lookback))

    @cached_property
    def stored_final_games(self) -> DataFrame:
        return self.games.filter(F.col("event_status") == ingest.FINAL)

    # ---- stand-in projections and their points
    @cached_property
    def naive_player_projections(self) -> DataFrame:
        return projections.naive_player_projections(self.team_games, self.upcoming_team_games,
                                                    self._recent(self.offensive_player_stats),
                                                    self.projected_statuses, self.lookback)

    @cached_property
    def naive_defense_projections(self) -> DataFrame:
        return projections.naive_defense_projections(self.team_games, self.upcoming_team_games,
                                                     self.defensive_team_stats,
                                                     self.stat_table("defensive_player_stats"), self.lookback)

    @cached_property
    def player_projections(self) -> DataFrame:
        """Player projections feeding salaries and lineups (lookback means unless replaced)."""
        return self.naive_player_projections

    @cached_property
    def defense_projections(self) -> DataFrame:
        return self.naive_defense_projections

    @cached_property
    def scored_player_projections(self) -> DataFrame:
        return self._stored("player_projection_points",
                            projections.score_player_projections(self.player_projections, self.games))

    @cached_property
    def scored_defense_projections(self) -> DataFrame:
        return self._stored("defense_projection_points",
                            projections.score_defense_projections(self.defense_projections))

    # ---- salaries and lineups
    @cached_property
    def salaries(self) -> DataFrame:
        return salaries.read_salary_sheets(self.feeds.salary_sheet)

    @cached_property
    def player_proj_points(self) -> DataFrame:
        return salaries.player_proj_points(self.scored_player_projections, self.players, self.teams)

    @cached_property
    def player_salary_pairs(self) -> DataFrame:
        return salaries.match_player_salaries(self.salaries, self.player_proj_points, self.leagues)

    @cached_property
    def defense_salary_pairs(self) -> DataFrame:
        return salaries.match_defense_salaries(self.salaries, self.teams, self.leagues,
                                               self.scored_defense_projections)

    @cached_property
    def dated_salaries(self) -> DataFrame:
        return self._stored("dated_salaries", salaries.date_salaries(
            self.salaries, self.player_salary_pairs, self.defense_salary_pairs, self.upcoming_games))

    @cached_property
    def candidate_pools(self) -> DataFrame:
        players = salaries.slate_pairs(self.player_salary_pairs, self.dated_salaries, self.upcoming_games)
        teams = salaries.slate_pairs(self.defense_salary_pairs, self.dated_salaries, self.upcoming_games)
        return self._stored("candidate_pools", lineups.candidate_pools(players, teams))

    @cached_property
    def best_lineups(self) -> DataFrame:
        return self._stored("best_lineups", lineups.best_lineups(self.candidate_pools, self.players,
                                                                 self.upcoming_team_games))

    @cached_property
    def lineup_report(self) -> DataFrame:
        return lineups.lineup_report(self.best_lineups, self.players, self.teams)
