from matchform.cli import main
from matchform.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
