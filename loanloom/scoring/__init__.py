"""Credit risk models built on the mart's datasets: feature screening, training, evaluation and scoring."""
