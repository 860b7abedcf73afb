"""Training parameters of the pairwise-ranking model."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RankConfig:
    """Hyperparameters of one BPR training run.

    ``support_threshold`` is a count of distinct users: a movie is kept when strictly more users
    than this rated it. ``steps`` are mini-batch updates, not epochs. Updates of an entity are
    averaged over its appearances in a batch, so a larger batch does not take a larger step.
    """

    k: int = 25
    steps: int = 4000
    batch_size: int = 1000
    learning_rate: float = 0.05
    bias_reg: float = 0.002
    user_reg: float = 0.005
    pos_reg: float = 0.003
    neg_reg: float = 0.0003
    support_threshold: int = 1
    seed: int = 42
    # Steps whose batches are drawn together in one distributed sampling job; None draws as many
    # steps at once as fit in ``draws_per_job`` candidate draws. These stay small enough to be
    # broadcast, so a job scans the interactions and never shuffles them.
    sample_chunk: int | None = None
    draws_per_job: int = 1_000_000
    # Steps between full factor snapshots; in between a step writes only the rows it changed.
    # None picks 1 for factor tables up to ``small_factor_bytes`` (rewriting them is cheaper than
    # extra jobs) and ``large_compact_every`` above.
    compact_every: int | None = None
    large_compact_every: int = 100
    small_factor_bytes: int = 256 * 1024 * 1024
    # Evaluation bag size is ceil(floor(eval_scale * sqrt(U)) / B) * B.
    eval_scale: float = 100.0

    def with_(self, **changes) -> "RankConfig":
        return replace(self, **changes)

    def validate(self) -> None:
        if self.k < 1:
            raise ValueError("k must be at least 1")
        if self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")
        if self.steps < 0:
            raise ValueError("steps must not be negative")
        if self.sample_chunk is not None and self.sample_chunk < 1:
            raise ValueError("sample_chunk must be at least 1")
        if self.compact_every is not None and self.compact_every < 1:
            raise ValueError("compact_every must be at least 1")

    def one_pass(self, n_pairs: int, steps: int) -> "RankConfig":
        """``steps`` steps that together draw at least as many triples as there are rated pairs."""
        return self.with_(steps=steps, batch_size=max(self.batch_size, -(-n_pairs // steps)))

    def steps_per_sampling_job(self, draws_per_step: int) -> int:
        """Steps whose batches one sampling job draws (one pass over the interactions)."""
        if self.sample_chunk is not None:
            return self.sample_chunk
        return max(1, self.draws_per_job // max(draws_per_step, 1))

    def compaction_interval(self, n_entities: int) -> int:
        """Steps between full snapshots for a factor table of ``n_entities`` rows."""
        if self.compact_every is not None:
            return self.compact_every
        size = n_entities * (8 * self.k + 48)
        return 1 if size <= self.small_factor_bytes else self.large_compact_every
