"""End-to-end jobs: training, cleaning exports, serving and offline evaluation."""
