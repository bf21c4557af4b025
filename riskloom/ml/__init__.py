"""The fraud model: feature preprocessing, gradient-boosted trees and the model registry."""
