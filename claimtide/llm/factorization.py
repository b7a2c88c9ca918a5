"""A factorization machine for binary classification (Rendle, "Factorization Machines", 2010)."""

from dataclasses import dataclass

import numpy as np

from claimtide.llm.batches import expand_ranges, lengths_to_offsets


@dataclass(frozen=True)
class SparseRows:
    """A CSR feature matrix with no empty rows. Row ``i`` spans offsets ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        _, positions = expand_ranges(
            self.bounds[row_indices], self.bounds[row_indices + 1]
        )
        return SparseRows(
            lengths_to_offsets(np.diff(self.bounds)[row_indices]),
            self.features[positions],
            self.values[positions],
        )

    def total(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` within each row."""
        return np.add.reduceat(entry_values, self.bounds[:-1])

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.bounds))


@dataclass(frozen=True)
class Training:
    """Hyperparameters for mini-batch AdaGrad on the logistic loss. Training uses a fixed seed.

    Attributes:
        rank: Number of latent factors per feature.
        penalty: L2 regularization strength for all parameters except the bias.
        tolerance: Training stops once an epoch reduces the mean loss by less than this. There is no epoch limit.
    """

    rank: int = 8
    step: float = 0.1
    penalty: float = 1e-3
    batch_size: int = 128
    tolerance: float = 1e-3


@dataclass(frozen=True)
class Machine:
    """A factorization machine: linear weights plus pairwise interactions (inner products of ``factors`` columns)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        config: Training = Training(),
    ) -> "Machine":
        """Train a model to predict ``labels`` between 0 and 1. Requires at least one row."""
        rng = np.random.default_rng(0)
        is_seen = np.bincount(rows.features, minlength=n_features) > 0
        model = cls(
            np.zeros(1),
            np.zeros(n_features),
            rng.normal(0, 0.01, (config.rank, n_features)) * is_seen,
        )
        params = model.bias, model.weights, model.factors
        # Initialize the AdaGrad accumulators above zero so a feature seen only once does not take a full step.
        accumulators = [np.full_like(param, 1e-3) for param in params]
        # Repeat small datasets within each epoch so the epoch loss is a meaningful convergence signal.
        n_batches = max(len(rows) // config.batch_size, 32)
        prev_loss = np.inf
        while True:
            order = np.resize(
                rng.permutation(len(rows)),
                max(len(rows), n_batches * config.batch_size),
            )
            loss = 0.0
            for batch in np.array_split(order, n_batches):
                batch_loss, gradients = model.gradients(
                    rows.take(batch), labels[batch], config.penalty
                )
                loss += batch_loss / n_batches
                for param, gradient, accumulator in zip(
                    params, gradients, accumulators
                ):
                    accumulator += gradient**2
                    param -= config.step * gradient / np.sqrt(accumulator)
            if not loss < prev_loss - config.tolerance:
                return model
            prev_loss = loss

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return _sigmoid(self.logits(rows)[0])

    def logits(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each row's logit, along with the per-row weighted sums for each latent factor.

        The pairwise interactions add up to half of (the square of the sum minus the sum of the squares),
        so the cost per row is linear rather than quadratic in its number of features.
        """
        logits = self.bias + rows.total(self.weights[rows.features] * rows.values)
        factor_sums = []
        for factor in self.factors:
            terms = factor[rows.features] * rows.values
            factor_sums.append(rows.total(terms))
            logits += (factor_sums[-1] ** 2 - rows.total(terms**2)) / 2
        return logits, factor_sums

    def gradients(
        self, rows: SparseRows, labels: np.ndarray, penalty: float
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean logistic loss and the regularized objective's gradients for bias, weights and factors."""
        logits, factor_sums = self.logits(rows)
        errors = (_sigmoid(logits) - labels) / len(rows)
        entry_grads = rows.spread(errors) * rows.values

        def sum_by_feature(entry_values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, entry_values, len(self.weights))

        factor_grads = np.stack(
            [
                sum_by_feature(entry_grads * rows.spread(factor_sum))
                for factor_sum in factor_sums
            ]
        )
        factor_grads += (
            penalty - sum_by_feature(entry_grads * rows.values)
        ) * self.factors
        loss = np.mean(np.logaddexp(0, logits) - labels * logits)
        return loss, [
            errors.sum(keepdims=True),
            sum_by_feature(entry_grads) + penalty * self.weights,
            factor_grads,
        ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
