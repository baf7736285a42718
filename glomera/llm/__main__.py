"""Run a corpus job from the command line: ``python -m glomera.llm <job> --source <tables> [options]``."""

from glomera.cli import build_parser, main
from glomera.llm import queries

if __name__ == "__main__":
    main(
        parser=build_parser(
            {job.__name__: job for job in queries.JOBS},
            "Spark jobs that prepare a text corpus.",
        )
    )
