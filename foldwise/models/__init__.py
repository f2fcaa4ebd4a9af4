"""Learners and cross-fitting. Tree and linear models use MLlib; the neural network is trained in Spark tasks."""
