"""Entry point for running the text operators with ``python -m kerbline.llm`` or ``spark-submit``."""

from kerbline.llm.cli import main

if __name__ == "__main__":
    main()
