"""Small statistical models of the order lines. Spark aggregates the lines into each model's inputs."""
