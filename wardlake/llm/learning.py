"""Minimal numerical optimisation routines for training the classifiers on bounded inputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities, with one row per example."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def cross_entropy(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient w.r.t. ``logits``. ``targets`` holds per-class weights for each example."""
    probabilities = softmax(logits)
    loss = -np.sum(targets * np.log(np.maximum(probabilities, 1e-300)))
    return loss, probabilities * targets.sum(axis=1, keepdims=True) - targets


def minimize(
    objective: Callable[..., tuple[float, Sequence[np.ndarray]]],
    initial_params: Sequence[np.ndarray],
    n_steps: int,
) -> list[np.ndarray]:
    """Minimize with L-BFGS. ``objective`` takes the parameter arrays and returns the loss and gradients."""
    split_indices = np.cumsum([array.size for array in initial_params])[:-1]

    def unflatten(params: np.ndarray) -> list[np.ndarray]:
        return [
            part.reshape(array.shape)
            for part, array in zip(np.split(params, split_indices), initial_params)
        ]

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradients = objective(*unflatten(params))
        return loss, np.concatenate(gradients, axis=None)

    params = np.concatenate(initial_params, axis=None)
    loss, gradient = evaluate(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(n_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while -step @ gradient > 1e-7 * max(loss, 1):
            new_loss, new_gradient = evaluate(params + step)
            if new_loss <= loss + 1e-4 * (step @ gradient):
                break
            step /= 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history = [*history[-7:], (step, new_gradient - gradient)]
        params, loss, gradient = params + step, new_loss, new_gradient
    return unflatten(params)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a multinomial logistic regression with an L2 penalty and return the feature-by-class weights."""

    def objective(weights: np.ndarray) -> tuple[float, list[np.ndarray]]:
        loss, logit_gradient = cross_entropy(features @ weights, targets)
        return loss + penalty / 2 * np.sum(weights**2), [
            features.T @ logit_gradient + penalty * weights
        ]

    return minimize(
        objective, [np.zeros((features.shape[1], targets.shape[1]))], n_steps=150
    )[0]


def indicator_matrix(
    examples: Sequence[Sequence[str]], vocabulary: Sequence[str]
) -> np.ndarray:
    """Multi-hot encode each example as a row, ignoring out-of-vocabulary features."""
    feature_index = {feature: index for index, feature in enumerate(vocabulary)}
    matrix = np.zeros((len(examples), len(vocabulary)))
    for row, features in zip(matrix, examples):
        row[
            [feature_index[feature] for feature in features if feature in feature_index]
        ] = 1
    return matrix


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from past steps and gradient deltas."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
