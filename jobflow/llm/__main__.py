"""Entry point for ``python -m jobflow.llm``."""

from jobflow.llm.commands import main

if __name__ == "__main__":
    main()
