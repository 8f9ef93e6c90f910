"""Newton's method for linear models with cross-entropy loss, using terms that can be summed over rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tamiz.errors import DataCheckError

MAX_EVALUATIONS = 1_000
# Convergence is quadratic, so the error remaining after a step this small is negligible.
STEP_TOLERANCE = 1e-5
# The conjugate gradient solver stops once the residual has shrunk by this factor.
RESIDUAL_TOLERANCE = 1e-7

# The penalised loss at a point, and a function that computes the Newton step from that point.
type Evaluation = tuple[float, Callable[[], np.ndarray]]
type LinearMap = Callable[[np.ndarray], np.ndarray]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def cross_entropy_terms(
    x: np.ndarray, target: np.ndarray, weight: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Return the weighted loss, gradient and Hessian packed into one vector. The intercept is the last parameter."""
    design = np.column_stack([x, np.ones(len(x))])
    log_odds = design @ params
    probs = sigmoid(log_odds)
    loss = weight @ (np.logaddexp(0, log_odds) - target * log_odds)
    hessian = (design.T * (weight * probs * (1 - probs))) @ design
    return np.concatenate(
        [[loss], design.T @ (weight * (probs - target)), hessian.ravel()]
    )


def minimise_penalised_loss(
    compute_terms: Callable[[np.ndarray], np.ndarray], penalty: np.ndarray
) -> np.ndarray:
    """Minimise the loss from `cross_entropy_terms` plus the L2 term `penalty @ params**2 / 2`."""
    n_params = len(penalty)

    def evaluate(params: np.ndarray) -> Evaluation:
        (loss,), gradient, hessian = np.split(compute_terms(params), [1, 1 + n_params])
        penalised_hessian = hessian.reshape(n_params, n_params) + np.diag(penalty)
        penalised_gradient = gradient + penalty * params
        return loss + penalty @ params**2 / 2, lambda: np.linalg.solve(
            penalised_hessian, penalised_gradient
        )

    return run_damped_newton(evaluate, n_params)


def conjugate_gradients(
    matvec: LinearMap, precondition: LinearMap, target: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system, given its matrix-vector product and a preconditioner."""
    solution = np.zeros_like(target)
    residual = target
    direction = precondition(target)
    initial_sq_norm = sq_norm = residual @ direction
    while sq_norm > RESIDUAL_TOLERANCE**2 * initial_sq_norm:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        direction = preconditioned + (residual @ preconditioned) / sq_norm * direction
        sq_norm = residual @ preconditioned
    return solution


def run_damped_newton(
    evaluate: Callable[[np.ndarray], Evaluation], n_params: int
) -> np.ndarray:
    """Run Newton's method from zero until convergence, halving any step that increases the loss."""
    params = np.zeros(n_params)
    step = np.zeros(n_params)
    best_loss = np.inf
    for _ in range(MAX_EVALUATIONS):
        candidate = params - step
        loss, compute_step = evaluate(candidate)
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        params = candidate
        best_loss = loss
        step = compute_step()
        if np.all(np.abs(step) <= STEP_TOLERANCE * np.maximum(1, np.abs(params))):
            return params - step
    raise DataCheckError(f"the fit did not converge in {MAX_EVALUATIONS} steps")
