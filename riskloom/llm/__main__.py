"""Run a job with ``python -m riskloom.llm`` or by passing this file to ``spark-submit``."""

from riskloom.llm.cli import main

if __name__ == "__main__":
    main()
